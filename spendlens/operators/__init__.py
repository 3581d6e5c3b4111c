"""Table-level operators over conformed billing, recommendation and carbon frames."""

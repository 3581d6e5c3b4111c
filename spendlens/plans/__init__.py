"""Composed jobs: one function per report query, and the full analysis report."""

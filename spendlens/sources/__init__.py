"""Table readers, the billing ingest job and file exports."""

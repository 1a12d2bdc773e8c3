"""The star schema, its marts and their data quality checks."""

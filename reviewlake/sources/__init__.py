"""Readers and writers: scans, the raw zone, lake tables, the catalog and JDBC."""

"""Cleaning, data quality validation, deduplication and audits for raw reviews."""

"""Declarative data quality checks, run in batches to minimize table scans."""

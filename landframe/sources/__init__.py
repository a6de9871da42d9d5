"""Readers for raw tables, ingestion jobs with quarantine, catalogs and table writers."""

"""Incremental ingestion of archives as they land."""

"""Models, ingestion jobs and the warehouse build."""

"""Multi-step pipelines that write tables and analysis results: ingest, curate, merge and batch."""

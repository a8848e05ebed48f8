"""Structured Streaming jobs over landed files: Bronze ingest, Silver upsert and views kept current."""

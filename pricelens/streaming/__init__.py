"""Incremental ingestion of crawl files and captures with Structured Streaming."""

"""Structured Streaming ingestion, enrichment and running summaries of trip events."""

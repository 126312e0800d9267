"""Incremental refresh of curves from a quote feed read as a Structured Streaming source."""

"""Rules, feed enrichment and decisions on Structured Streaming."""

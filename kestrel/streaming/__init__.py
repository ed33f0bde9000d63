"""Structured Streaming jobs over arriving log and flight files, an idempotent versioned
sink, and the idempotent per-file merge of traffic totals."""

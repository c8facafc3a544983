"""Structured Streaming jobs that keep clean tables and marts current as files land."""

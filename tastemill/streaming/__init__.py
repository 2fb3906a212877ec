"""Restartable Structured Streaming jobs that ingest files from landing folders."""

"""Structured Streaming jobs that ingest files from watched directories into the stores."""

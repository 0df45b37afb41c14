"""Structured Streaming jobs that ingest from a landing folder and resume from checkpoints."""

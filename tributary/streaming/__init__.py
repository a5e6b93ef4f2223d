"""Structured Streaming forms of the jobs: state under a checkpoint, idempotent changelog sinks."""

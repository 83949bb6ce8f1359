"""Structured Streaming jobs over landed files, with checkpoints and idempotent sinks."""

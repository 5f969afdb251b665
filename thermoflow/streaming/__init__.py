"""Structured Streaming forms of the jobs: file streams in, checkpointed idempotent sinks out."""

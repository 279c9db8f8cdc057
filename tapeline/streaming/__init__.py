"""Checkpointed Structured Streaming jobs and their shared utilities."""

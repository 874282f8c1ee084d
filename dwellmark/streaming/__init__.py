"""Structured Streaming jobs. Each stores checkpoints alongside its output and resumes with exactly-once semantics."""

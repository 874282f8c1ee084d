"""Batch jobs that read and write storage. Every job is safe to interrupt and rerun."""

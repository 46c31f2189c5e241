"""Structured Streaming jobs: incremental load and job-log tables."""

"""Structured Streaming jobs and their write-once outputs."""

"""Structured Streaming jobs: keep the curated output and the activity history current."""

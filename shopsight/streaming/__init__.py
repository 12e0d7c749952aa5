"""Structured Streaming jobs: live counts, landing, de-duplication, upserts."""

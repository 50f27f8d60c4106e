"""Structured Streaming jobs: page captures and repository records as they arrive."""

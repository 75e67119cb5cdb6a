"""Structured Streaming jobs: live feeds, ride session state, landing."""

"""Structured Streaming jobs: incremental arrivals, status and landing-file loads."""

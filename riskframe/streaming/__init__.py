"""Structured Streaming jobs: scoring applications and recording decisions."""

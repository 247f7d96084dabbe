"""Structured Streaming jobs: loads driven by arrival notices or by files landing in a folder."""

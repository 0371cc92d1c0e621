"""Structured Streaming jobs over landed files: restartable dedup, minute sums and windows."""

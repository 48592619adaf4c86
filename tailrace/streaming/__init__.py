"""Structured Streaming jobs whose results are independent of batch size and arrival order."""

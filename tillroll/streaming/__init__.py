"""Incremental jobs over the order feed and the order-line feed (Structured Streaming)."""

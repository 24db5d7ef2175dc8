"""The review monitor as Structured Streaming queries."""

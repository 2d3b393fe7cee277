"""Structured Streaming jobs over the topic and the delivery log."""

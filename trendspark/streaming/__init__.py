"""Structured Streaming jobs: stateless filters, running counts and the stateful burst detector."""

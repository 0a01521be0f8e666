"""Structured Streaming jobs: the delivery log and continuously landing stop events."""

"""Structured Streaming jobs over the page snapshot and the review corpus."""

"""Structured Streaming jobs. Each consumes a streaming DataFrame and incrementally updates stored tables."""

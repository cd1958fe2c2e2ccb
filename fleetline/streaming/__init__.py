"""Structured Streaming over the trip topic: readers, decoding, windowed
jobs and replay-safe sinks."""

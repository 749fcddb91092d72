"""Structured Streaming jobs for a growing corpus, incoming shard files and live logs."""

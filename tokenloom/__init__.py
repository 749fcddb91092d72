"""Spark jobs that turn a text corpus into token shards, and token shards into training batches."""

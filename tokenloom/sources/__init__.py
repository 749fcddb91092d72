"""Readers and writers for tables, shard files, manifests, logs and folder listings."""

"""Per-run training of next-token models, implemented as Spark aggregations."""

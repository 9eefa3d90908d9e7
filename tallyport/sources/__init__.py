"""Data sources: delivery buckets, bucket snapshots and typed tables."""

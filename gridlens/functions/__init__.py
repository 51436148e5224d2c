"""Column-level helpers: UTC buckets, ISO parsing and exact decimal maths."""

"""DataFrame transforms: trusted layer, dense ids, skew-safe joins, star schema, analytics."""

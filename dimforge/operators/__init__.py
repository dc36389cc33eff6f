"""Table-level operators: dense numbering, membership, lookups, windows, aggregates and tokens."""

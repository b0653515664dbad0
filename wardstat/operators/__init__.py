"""Schema-generic DataFrame operators: joins, deduplication, history, pivots and checks."""

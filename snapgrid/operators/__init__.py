"""Domain-independent DataFrame operators: joins, pivots, ranking and graph algorithms."""

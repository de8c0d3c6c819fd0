"""Analyses of the snapshot history: listings, prices, ratings and sectors over time."""

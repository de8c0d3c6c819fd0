"""Cardinality and quantile sketches, and statistical models of ratings, scores and prices."""

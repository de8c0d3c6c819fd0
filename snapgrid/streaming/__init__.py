"""Streaming jobs that keep tables up to date, handling late, duplicate and out-of-order files."""

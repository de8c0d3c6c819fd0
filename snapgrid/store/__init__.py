"""Ingest snapshots and deliveries into persisted tables and keep those tables up to date."""

"""Data quality audits for duplicate keys, coverage gaps and anomalous values."""

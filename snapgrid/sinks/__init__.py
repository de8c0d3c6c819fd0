"""Output sinks: report targets and partitioned tables."""

"""Report definitions, and the lazy plans that turn snapshots into long and wide tables."""

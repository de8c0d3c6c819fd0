"""Wide report exports, report variants and related lookups."""

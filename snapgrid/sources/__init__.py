"""Source tables, and readers for files, databases and incoming text records."""

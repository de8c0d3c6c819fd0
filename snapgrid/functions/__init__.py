"""Column expressions for snapshot dates, numeric cleaning and spreadsheet formatting."""

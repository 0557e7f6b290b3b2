"""Input tables, delivered CSV files, and table writes with atomic publish."""

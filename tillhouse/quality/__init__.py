"""Data quality rules, reports and validation checks that can fail a load."""

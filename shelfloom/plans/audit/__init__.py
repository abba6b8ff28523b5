"""Data quality audit of the raw review and product exports."""

"""Data quality checks for the source feeds and silver tables."""

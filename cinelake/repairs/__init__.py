"""Repair jobs for data quality issues: recover lost values and remove stale rows."""

"""Batch jobs that move data from the CSV exports through bronze into the silver tables."""

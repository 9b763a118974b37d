"""A Spark pipeline for a film catalogue: CSV to bronze, bronze to silver, silver to reports."""

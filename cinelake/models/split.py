"""Default cutoff date for model training data."""

from datetime import date

CUTOFF = date(2018, 1, 1)

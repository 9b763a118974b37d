"""Column expressions for parsing raw feed text and computing shared report metrics."""

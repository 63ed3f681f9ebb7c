"""Column expressions for text, dates, identifiers, names and metrics."""

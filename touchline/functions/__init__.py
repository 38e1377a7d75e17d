"""Column expressions for cell parsing, calendars, names and exact ratios."""

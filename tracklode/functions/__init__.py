"""Column expressions for names, dates, JSON values and ratios."""

"""Column expressions: dates, casts, window bounds and labels."""

"""Column expressions for parsing, date arithmetic and change metrics."""

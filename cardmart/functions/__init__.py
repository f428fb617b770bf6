"""Column expressions for text cleaning, parsing, date arithmetic and monetary aggregates."""

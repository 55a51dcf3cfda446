"""Column expressions: rounding, date arithmetic, text normalisation and seeded random values."""

"""Column expressions and conversions between Arrow columns and NumPy arrays."""

"""Column expressions and a few per-image NumPy transforms."""

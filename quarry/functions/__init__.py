"""Column-level helpers: probability distributions for tests, text expressions."""

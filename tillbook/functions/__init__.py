"""Column expressions for strict date and field parsing, exact money math and report metrics."""

"""Column expressions for date keys, price measures, bar quality checks and parsing provider responses."""

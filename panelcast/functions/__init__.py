"""Column expressions: numeric helpers and name parsing."""

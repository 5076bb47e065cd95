"""Column expressions for dates, text, numbers and deterministic randomness. None requires a shuffle."""

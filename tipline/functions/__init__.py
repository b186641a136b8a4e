"""Column expressions: shift calendar, measures, labels and JSON payloads."""

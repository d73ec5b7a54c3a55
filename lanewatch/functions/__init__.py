"""Column expressions: text parsing, names, time, geometry and JSON records."""

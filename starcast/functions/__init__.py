"""Column expressions: event parsing, feature and label formulas."""

"""Column expressions: text parsing, rates, labels and formatting."""

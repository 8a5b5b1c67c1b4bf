"""Column expressions for text parsing, UTC time arithmetic and numeric operations."""

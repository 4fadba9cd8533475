"""Column expressions for the business rules. None of them raises on malformed values."""

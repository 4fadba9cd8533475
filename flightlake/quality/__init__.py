"""Data quality checks, metrics and repairs for the flight data."""

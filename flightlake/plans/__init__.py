"""Batch jobs that build and audit the Bronze, Silver and Gold layers of a data lake."""

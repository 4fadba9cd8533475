"""Flight punctuality analytics on Apache Spark, from raw CSV exports to reports and models."""

__version__ = "0.1.0"

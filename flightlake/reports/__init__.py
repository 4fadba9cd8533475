"""Punctuality reports.

Every report aggregates the flights first, using Spark's partial aggregation before the shuffle.
Joins and windows then run at route, airport or day grain, where row counts do not grow with
flight volume.
"""

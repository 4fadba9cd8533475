"""Flight delay and cancellation models.

Each model scans the flights once, aggregates them to counts or moments, and is fitted on those.
"""

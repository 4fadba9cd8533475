"""Graph algorithms on the route network.

Flights are read once and aggregated into edges. Each algorithm iterates over the edges with joins
and aggregations, checkpointing every step to shared storage so that losing an executor only
requires recomputing one step.
"""

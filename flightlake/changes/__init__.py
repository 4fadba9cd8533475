"""Incremental processing of the update feed: corrections, late-arriving records and deletes."""

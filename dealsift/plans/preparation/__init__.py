"""Queries that build and profile training data from the tracker and workbooks."""

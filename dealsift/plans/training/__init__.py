"""Queries that train models."""

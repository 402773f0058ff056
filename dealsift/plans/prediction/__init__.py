"""Queries that label descriptions with a saved model."""

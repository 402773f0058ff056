"""Queries over the hosted model's call log."""

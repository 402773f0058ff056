"""Queries that triage articles and report on the results."""

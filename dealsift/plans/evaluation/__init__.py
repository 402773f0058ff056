"""Queries that evaluate models and thresholds against the tracker."""

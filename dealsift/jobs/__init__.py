"""Batch jobs that take DataFrames and an output path, write results to durable storage and report the outcome."""

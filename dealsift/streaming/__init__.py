"""Structured Streaming versions of the jobs.

Each `start_*` function takes a stream, an output path and `batches.StreamOptions`, and returns the running query.
When restarted with the same output path, a query resumes from its checkpoint. Watermarks are not used because late
rows must never be dropped.
"""

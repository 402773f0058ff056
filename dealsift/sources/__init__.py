"""Data sources and sinks: input tables, files, streaming feeds and versioned output directories."""

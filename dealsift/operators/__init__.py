"""DataFrame-to-DataFrame transformations that do not reference storage paths or write data."""

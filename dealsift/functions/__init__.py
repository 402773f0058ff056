"""Row-level expression helpers.

Most take and return Spark SQL expression strings, which Spark parses in a single call; building the same 18-label
expressions from `Column` objects takes thousands of JVM calls. `keywords` and `tokens` contain the two
Arrow kernels.
"""

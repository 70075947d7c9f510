"""Row-level logic implemented as Spark SQL expressions that run in the JVM.

These functions take and return SQL strings, so they compose freely and need a single JVM call
regardless of expression size.
"""

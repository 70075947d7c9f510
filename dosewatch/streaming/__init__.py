"""Structured Streaming versions of the batch jobs.

Records may arrive years late, so these jobs use no watermarks and never drop late data. Once a
stream has caught up, its output matches the batch result regardless of input order or batching.
"""

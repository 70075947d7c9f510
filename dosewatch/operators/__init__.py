"""General-purpose DataFrame operators that stay exact and distribute work under heavy key skew.

They contain no clinical logic. Column names that start with an underscore are reserved for their
temporary columns.
"""

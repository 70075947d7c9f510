"""Medication-safety analytics on electronic health records, built on PySpark."""

__version__ = "0.1.0"

"""Medication-safety analyses, implemented as DataFrame transformations.

The results are screening signals that flag records for review, not clinical findings.
"""

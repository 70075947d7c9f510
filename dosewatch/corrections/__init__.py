"""Apply a change feed of corrections to the medications table without a full reload."""

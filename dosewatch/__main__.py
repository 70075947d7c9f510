"""CLI entry point for `python -m dosewatch` and `spark-submit dosewatch/__main__.py`."""

from dosewatch.cli import main

main()

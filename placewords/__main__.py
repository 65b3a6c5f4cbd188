"""CLI entry point for `python -m placewords` and spark-submit."""

from placewords.cli import main

main()

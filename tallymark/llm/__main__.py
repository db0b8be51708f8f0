"""CLI entry point for the text operators: ``python -m tallymark.llm COMMAND DATA``."""

from tallymark.catalogue import discover_queries
from tallymark.cli import main

raise SystemExit(main(commands=discover_queries(["llm"])))

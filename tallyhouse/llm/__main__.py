"""Command-line entry point for the corpus queries: ``python -m tallyhouse.llm``."""

from tallyhouse.catalog import discover_jobs
from tallyhouse.cli import main
from tallyhouse.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))

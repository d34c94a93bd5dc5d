"""Entry point for ``python -m parcelwise.llm``, which exposes the corpus queries as subcommands."""

from parcelwise.cli import discover_jobs, main
from parcelwise.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))

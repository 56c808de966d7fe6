"""CLI entry point that also registers the corpus jobs: ``python -m sluicebox.llm run --help``."""

import sys

from sluicebox.cli import main
from sluicebox.llm import jobs
from sluicebox.registry import job

if __name__ == "__main__":
    for function in jobs.ALL_JOBS:
        job(function)
    sys.exit(main())

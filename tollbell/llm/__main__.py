"""Command-line entry point for the corpus jobs: `python -m tollbell.llm JOB DATA_DIR`."""

from tollbell.cli import main
from tollbell.llm import queries
from tollbell.plans.catalog import discover_jobs

if __name__ == "__main__":
    main(offered=discover_jobs(queries))

"""Command-line interface: `python -m shelfloom.llm <job> --data-dir ... [--save-as ...]`."""

from shelfloom.cli import discover_jobs, main
from shelfloom.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))

"""CLI entry point: ``python -m clickpath.llm JOB --data-dir DIR --out-dir DIR [options]``."""

from clickpath.cli import main
from clickpath.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)

"""Command-line interface: ``python -m viewtide.llm JOB --data FOLDER --output FOLDER [options]``."""

from viewtide.cli import main
from viewtide.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)

"""Command-line entry point for the corpus jobs: ``python -m riskloom.llm JOB DATA_DIR [options]``."""

import sys

from riskloom.cli import discover_jobs, main
from riskloom.llm import jobs

sys.exit(main(jobs=discover_jobs(jobs)))

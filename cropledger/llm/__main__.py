"""Command-line entry point for the corpus jobs: ``python -m cropledger.llm JOB ...``."""

import sys

from cropledger.cli import main
from cropledger.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))

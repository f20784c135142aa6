"""Run the corpus operators with ``python -m trialhouse.llm``."""

import sys

from trialhouse.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())

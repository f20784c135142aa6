"""Entry point for ``python -m trialhouse`` and ``spark-submit``."""

import sys

from trialhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())

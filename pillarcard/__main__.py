"""Entry point for `python -m pillarcard` and for spark-submit."""

import sys

from pillarcard.cli import main

if __name__ == "__main__":
    sys.exit(main())

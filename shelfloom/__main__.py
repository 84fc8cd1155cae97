"""CLI entry point for ``python -m shelfloom`` and ``spark-submit``."""

import sys

from shelfloom.cli import main

if __name__ == "__main__":
    sys.exit(main())

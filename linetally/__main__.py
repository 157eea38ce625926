"""CLI entry point for ``python -m linetally`` and ``spark-submit``."""

import sys

from linetally.cli import main

if __name__ == "__main__":
    sys.exit(main())

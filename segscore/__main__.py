"""CLI entry point for ``python -m segscore`` and ``spark-submit``."""

import sys

from segscore.cli import main

if __name__ == "__main__":
    sys.exit(main())

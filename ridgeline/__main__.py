"""CLI entry point for `python -m ridgeline` and spark-submit."""

import sys

from ridgeline.cli import main

if __name__ == "__main__":
    sys.exit(main())

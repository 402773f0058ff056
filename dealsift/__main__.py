"""CLI entry point for `python -m dealsift` and spark-submit."""

import sys

from dealsift.cli import main

if __name__ == "__main__":
    sys.exit(main())

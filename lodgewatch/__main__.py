"""CLI entry point for `python -m lodgewatch` and spark-submit."""

import sys

from lodgewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())

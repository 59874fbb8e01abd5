"""CLI entry point for `python -m chainloom` and `spark-submit`."""

import sys

from chainloom.cli import main

if __name__ == "__main__":
    sys.exit(main())

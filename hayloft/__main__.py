"""CLI entry point for `python -m hayloft` and `spark-submit`."""

import sys

from hayloft.cli import main

if __name__ == "__main__":
    sys.exit(main())

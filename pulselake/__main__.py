"""Entry point for `python -m pulselake` and `spark-submit`."""

import sys

from pulselake.cli import main

if __name__ == "__main__":
    sys.exit(main())

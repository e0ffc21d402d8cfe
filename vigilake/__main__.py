"""CLI entry point for `python -m vigilake` and `spark-submit`."""

import sys

from vigilake.cli import main

if __name__ == "__main__":
    sys.exit(main())

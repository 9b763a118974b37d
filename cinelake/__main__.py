"""CLI entry point for `python -m cinelake` and `spark-submit`."""

import sys

from cinelake.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for ``python -m closecall`` and spark-submit."""

import sys

from closecall.cli import main

if __name__ == "__main__":
    sys.exit(main())

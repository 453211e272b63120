"""CLI entry point for ``python -m latecast`` and ``spark-submit latecast/__main__.py``."""

import sys

from latecast.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for `python -m staffscope` and `spark-submit staffscope/__main__.py`."""

import sys

from staffscope.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m skiprank`` and ``spark-submit``."""

import sys

from skiprank.cli import main

if __name__ == "__main__":
    sys.exit(main())

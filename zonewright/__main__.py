"""Entry point for ``python -m zonewright`` and ``spark-submit``."""

import sys

from zonewright.cli import main

if __name__ == "__main__":
    sys.exit(main())

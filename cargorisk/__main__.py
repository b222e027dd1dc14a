"""Entry point for ``python -m cargorisk`` and ``spark-submit``."""

import sys

from cargorisk.cli import main

if __name__ == "__main__":
    sys.exit(main())

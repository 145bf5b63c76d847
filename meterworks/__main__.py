"""Entry point for ``python -m meterworks`` and for ``spark-submit``."""

import sys

from meterworks.cli import main

if __name__ == "__main__":
    sys.exit(main())

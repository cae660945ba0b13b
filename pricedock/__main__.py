"""Entry point for ``python -m pricedock`` and ``spark-submit``."""

import sys

from pricedock.cli import main

if __name__ == "__main__":
    sys.exit(main())

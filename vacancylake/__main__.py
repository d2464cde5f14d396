"""Entry point for ``python -m vacancylake`` and for ``spark-submit``."""

import sys

from vacancylake.cli import main

if __name__ == "__main__":
    sys.exit(main())

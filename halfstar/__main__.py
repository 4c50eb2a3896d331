"""Entry point for ``python -m halfstar`` and for ``spark-submit``."""

import sys

from halfstar.cli import main

if __name__ == "__main__":
    sys.exit(main())

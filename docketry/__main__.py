"""Entry point for ``python -m docketry`` and ``spark-submit``."""

import sys

from docketry.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m ledgersieve`` and for ``spark-submit``."""

import sys

from ledgersieve.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m ledgersieve.llm`` and for ``spark-submit``."""

import sys

from ledgersieve.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())

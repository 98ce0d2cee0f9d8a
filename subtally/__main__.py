"""CLI entry point. Run ``python -m subtally`` or pass this file to ``spark-submit``."""

import sys

from subtally.cli import main

if __name__ == "__main__":
    sys.exit(main())

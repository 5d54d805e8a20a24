"""Entry point for ``python -m cineshard`` and ``spark-submit``."""

import sys

from cineshard.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Run a job with ``python -m cadre``, or by passing this file to ``spark-submit``."""

import sys

from cadre.cli import main

if __name__ == "__main__":
    sys.exit(main())

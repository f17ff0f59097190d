"""CLI entry point for ``python -m logloom`` and ``spark-submit``."""

import sys

from logloom.cli import main

sys.exit(main())

"""CLI entry point for ``python -m ledgerhouse`` and ``spark-submit``."""

import sys

from ledgerhouse.cli import main

sys.exit(main())

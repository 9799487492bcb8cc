"""CLI entry point for ``python -m hemicycle`` and ``spark-submit``."""

import sys

from hemicycle.cli import main

sys.exit(main())

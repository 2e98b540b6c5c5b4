"""CLI entry point for ``python -m tillsight`` and ``spark-submit``."""

import sys

from tillsight.cli import main

sys.exit(main())

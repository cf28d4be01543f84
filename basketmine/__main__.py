"""Entry point for ``python -m basketmine`` and ``spark-submit``."""

import sys

from basketmine.cli import main

sys.exit(main())

"""Entry point for ``python -m tokentrail`` and ``spark-submit``."""

import sys

from tokentrail.cli import main

sys.exit(main())

"""Entry point for ``python -m citeplate``. This file can also be passed to ``spark-submit``."""

import sys

from citeplate.cli import main

sys.exit(main())

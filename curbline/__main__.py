"""Entry point for ``python -m curbline`` and ``spark-submit``."""

import sys

from curbline.cli import main

sys.exit(main())

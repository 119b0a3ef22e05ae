"""Entry point for ``python -m caselake`` and ``spark-submit``."""

import sys

from caselake.cli import main

sys.exit(main())

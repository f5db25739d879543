"""Run ``python -m quarry``; see ``quarry.cli``."""

import sys

from quarry.cli import main

sys.exit(main())

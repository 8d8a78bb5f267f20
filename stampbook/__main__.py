"""Entry point for `python -m stampbook`."""

import sys

from stampbook.cli import main

sys.exit(main())

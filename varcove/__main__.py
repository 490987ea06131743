"""``python -m varcove``: see ``varcove.cli``."""

import sys

from varcove.cli import main

sys.exit(main())

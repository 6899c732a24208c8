"""``python -m basketry``: see ``basketry.cli``."""

import sys

from basketry.cli import main

sys.exit(main())

"""``python -m tripyard``: see :mod:`tripyard.cli`."""

import sys

from tripyard.cli import main

sys.exit(main())

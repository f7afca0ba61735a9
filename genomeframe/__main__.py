"""``python -m genomeframe``: see :mod:`genomeframe.cli`."""

import sys

from genomeframe.cli import main

sys.exit(main())

"""``python -m cohortlab``: see :mod:`cohortlab.cli`."""

import sys

from cohortlab.cli import main

sys.exit(main())

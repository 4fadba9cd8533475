"""Entry point for `spark-submit` and `python -m flightlake`."""

import sys

from flightlake.cli import main

sys.exit(main())

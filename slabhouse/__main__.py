"""Entry point for `python -m slabhouse` and for `spark-submit`."""

import sys

from slabhouse.cli import main

sys.exit(main())

"""Entry point for ``python -m cropledger`` and for spark-submit."""

import sys

from cropledger.cli import main

sys.exit(main())

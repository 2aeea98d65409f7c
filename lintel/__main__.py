"""Entry point for `python -m lintel`."""

import sys

from lintel.cli import main

sys.exit(main())

"""CLI entry point for `python -m saldo`."""

import sys

from saldo.cli import main

sys.exit(main())

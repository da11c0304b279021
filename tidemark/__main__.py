"""Entry point for ``python -m tidemark``."""

import sys

from tidemark.cli import main

sys.exit(main())

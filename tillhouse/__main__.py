"""Entry point for ``spark-submit`` and ``python -m tillhouse``."""

import sys

from tillhouse.cli.main import main

if __name__ == "__main__":
    sys.exit(main())

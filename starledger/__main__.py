"""Entry point for `python -m starledger` and `spark-submit`."""

import sys

from starledger.cli import main

if __name__ == "__main__":
    sys.exit(main())

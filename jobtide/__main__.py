"""Entry point for `python -m jobtide` and `spark-submit`."""

import sys

from jobtide.cli import main

if __name__ == "__main__":
    sys.exit(main())

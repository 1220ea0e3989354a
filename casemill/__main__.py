"""Entry point for ``python -m casemill`` and spark-submit."""

import sys

from casemill.cli import main

if __name__ == "__main__":
    sys.exit(main())

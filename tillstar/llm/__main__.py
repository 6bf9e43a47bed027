"""Entry point for ``python -m tillstar.llm``."""

import sys

from tillstar.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m tillbook.llm``."""

import sys

from tillbook.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for ``python -m leadvalue`` and ``spark-submit``."""

from leadvalue.cli import main

if __name__ == "__main__":
    main()

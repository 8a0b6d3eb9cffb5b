"""CLI entry point for ``python -m laplake`` and ``spark-submit``."""

from laplake.cli import main

if __name__ == "__main__":
    main()

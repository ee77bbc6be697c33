"""CLI entry point for ``python -m ridetide`` and ``spark-submit``."""

from ridetide.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for ``python -m launchwatch`` or ``spark-submit``."""

from launchwatch.cli import main

if __name__ == "__main__":
    main()

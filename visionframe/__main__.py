"""CLI entry point for ``python -m visionframe`` and ``spark-submit``."""

from visionframe.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for ``python -m filmkin`` and ``spark-submit``."""

from filmkin.cli import main

if __name__ == "__main__":
    main()

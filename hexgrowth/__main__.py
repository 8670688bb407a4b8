"""CLI entry point for ``python -m hexgrowth`` and ``spark-submit``."""

from hexgrowth.cli import main

if __name__ == "__main__":
    main()

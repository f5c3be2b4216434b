"""Entry point for running the CLI with ``python -m spendloom`` or ``spark-submit``."""

from spendloom.cli import main

if __name__ == "__main__":
    main()

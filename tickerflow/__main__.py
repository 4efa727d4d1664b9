"""CLI entry point for ``python -m tickerflow`` and ``spark-submit``."""

from tickerflow.cli import main

if __name__ == "__main__":
    main()

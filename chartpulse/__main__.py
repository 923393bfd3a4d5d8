"""CLI entry point for `python -m chartpulse` and spark-submit."""

from chartpulse.cli import main

if __name__ == "__main__":
    main()

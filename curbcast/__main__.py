"""CLI entry point for `python -m curbcast` and spark-submit."""

from curbcast.cli import main

if __name__ == "__main__":
    main()

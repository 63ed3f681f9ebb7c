"""CLI entry point for `python -m papertrends` and spark-submit."""

from papertrends.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point: ``python -m martforge`` or ``spark-submit martforge/__main__.py``."""

from martforge.cli import main

if __name__ == "__main__":
    main()

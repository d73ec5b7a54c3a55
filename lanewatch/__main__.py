"""Entry point for ``python -m lanewatch``."""

from lanewatch.cli import main

if __name__ == "__main__":
    main()

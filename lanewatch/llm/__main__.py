"""Entry point for ``python -m lanewatch.llm``."""

from lanewatch.llm.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m rowloom`` and ``spark-submit``."""

from rowloom.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m snapgrid`` and ``spark-submit``."""

from snapgrid.cli import main

if __name__ == "__main__":
    main()

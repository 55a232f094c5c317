"""Entry point for ``python -m spendsift`` and ``spark-submit``."""

from spendsift.cli import main

if __name__ == "__main__":
    main()

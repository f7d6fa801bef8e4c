"""Entry point for ``python -m undertone`` and ``spark-submit``."""

from undertone.cli import main

if __name__ == "__main__":
    main()

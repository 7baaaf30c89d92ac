"""Entry point for ``python -m quotelytics`` and ``spark-submit``."""

from quotelytics.cli import main

if __name__ == "__main__":
    main()

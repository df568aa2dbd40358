"""Entry point for ``python -m tidewatch`` and ``spark-submit``."""

from tidewatch.cli import main

if __name__ == "__main__":
    main()

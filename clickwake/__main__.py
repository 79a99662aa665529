"""Entry point for ``python -m clickwake`` and ``spark-submit``."""

from clickwake.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m vitrine`` and ``spark-submit``."""

from vitrine.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m mazorca`` and ``spark-submit``."""

from mazorca.cli import main

if __name__ == "__main__":
    main()

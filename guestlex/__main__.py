"""Entry point for ``python -m guestlex`` and for ``spark-submit``."""

from guestlex.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m mailtide`` and for ``spark-submit``."""

from mailtide.cli import main

if __name__ == "__main__":
    main()

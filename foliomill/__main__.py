"""CLI entry point for ``python -m foliomill`` and spark-submit."""

from foliomill.cli import main

if __name__ == "__main__":
    main()

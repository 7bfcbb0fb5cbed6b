"""Entry point for ``python -m courtstar`` and spark-submit."""

from courtstar.cli import main

if __name__ == "__main__":
    main()

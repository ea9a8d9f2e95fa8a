"""Entry point for ``python -m firmroll`` and spark-submit."""

from firmroll.cli import main

if __name__ == "__main__":
    main()

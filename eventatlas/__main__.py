"""Entry point for `python -m eventatlas` and spark-submit."""

from eventatlas.cli import main

if __name__ == "__main__":
    main()

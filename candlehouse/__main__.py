"""Entry point for `python -m candlehouse` and for spark-submit."""

from candlehouse.cli import main

if __name__ == "__main__":
    main()

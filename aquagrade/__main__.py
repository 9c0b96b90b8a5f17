"""Entry point for `python -m aquagrade` and `spark-submit`."""

from aquagrade.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m aquagrade.llm` and `spark-submit`."""

from aquagrade.llm.cli import main

if __name__ == "__main__":
    main()

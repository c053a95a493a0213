"""Entry point for `python -m wayfold.llm` and `spark-submit`."""

from wayfold.llm.cli import main

if __name__ == "__main__":
    main()

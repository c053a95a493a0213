"""Entry point for `python -m wayfold` and `spark-submit`."""

from wayfold.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m geomarts` and for `spark-submit`."""

from geomarts.cli import main

if __name__ == "__main__":
    main()

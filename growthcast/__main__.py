"""CLI entry point. Run `python -m growthcast --help`, or pass this file to `spark-submit`."""

from growthcast.cli import main

if __name__ == "__main__":
    main()

"""Run the CLI with ``python -m termloom`` or ``spark-submit``."""

from termloom.cli import main

if __name__ == "__main__":
    main()

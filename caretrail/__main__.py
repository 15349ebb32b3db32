"""Entry point for ``python -m caretrail`` and ``spark-submit``."""

from caretrail.cli import main

if __name__ == "__main__":
    main()

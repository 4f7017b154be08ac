"""Entry point for ``python -m potsync``; this file can also be passed to ``spark-submit``."""

from potsync.cli import main

if __name__ == "__main__":
    main()

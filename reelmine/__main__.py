"""CLI entry point for ``python -m reelmine`` and ``spark-submit``."""

from reelmine.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

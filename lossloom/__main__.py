"""Entry point for ``python -m lossloom`` and ``spark-submit``."""

from lossloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

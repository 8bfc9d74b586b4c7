"""Entry point for ``python -m leaksieve`` and ``spark-submit``."""

from leaksieve.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

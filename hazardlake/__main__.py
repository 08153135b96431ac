"""Entry point for ``python -m hazardlake`` and for ``spark-submit``."""

from hazardlake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

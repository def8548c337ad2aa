"""CLI entry point for ``python -m storetally`` and ``spark-submit storetally/__main__.py``."""

from storetally.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

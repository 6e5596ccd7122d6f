"""CLI entry point: ``python -m trophylake`` or ``spark-submit trophylake/__main__.py``."""

from trophylake.cli import main

if __name__ == "__main__":
    main()

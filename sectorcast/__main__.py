"""CLI entry point for ``python -m sectorcast`` and ``spark-submit``."""

from sectorcast.cli import main

main()

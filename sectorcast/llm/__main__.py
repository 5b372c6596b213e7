"""CLI entry point for the corpus jobs."""

from sectorcast.cli import main

main(packages=["sectorcast.llm"])

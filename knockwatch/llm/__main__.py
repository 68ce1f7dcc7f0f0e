"""Run a corpus query: ``python -m knockwatch.llm --help``."""

from knockwatch.llm.cli import main

main()

"""Run the CLI with ``python -m tillbook`` or ``spark-submit``."""

from tillbook.cli import main

main()

"""Entry point for ``python -m seismark`` and ``spark-submit``."""

from seismark.cli import main

main()

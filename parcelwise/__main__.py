"""Entry point for ``python -m parcelwise``. This file can also be passed to ``spark-submit``."""

from parcelwise.cli import main

main()

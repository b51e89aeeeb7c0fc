"""Entry point for ``python -m starmill``. This file can also be passed to ``spark-submit``."""

from starmill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

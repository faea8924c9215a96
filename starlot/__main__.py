"""Entry point for ``python -m starlot`` and ``spark-submit``."""

from starlot.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m dealflow`` and ``spark-submit``."""

from dealflow.cli import main

if __name__ == "__main__":
    main()

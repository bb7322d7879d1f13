"""Entry point for ``python -m crossgrain`` and ``spark-submit``."""

from crossgrain.cli import main

if __name__ == "__main__":
    main()

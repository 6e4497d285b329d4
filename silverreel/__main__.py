"""Entry point for ``python -m silverreel`` and for ``spark-submit``."""

from silverreel.cli import main

if __name__ == "__main__":
    main()

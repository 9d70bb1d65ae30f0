"""Entry point for ``python -m featuresweep`` and for ``spark-submit``."""

from featuresweep.cli import main

if __name__ == "__main__":
    main()

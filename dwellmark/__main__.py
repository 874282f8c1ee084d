"""Entry point for ``python -m dwellmark`` and ``spark-submit``."""

from dwellmark.plans.report_job import main

if __name__ == "__main__":
    main()

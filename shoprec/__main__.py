"""Entry point for `python -m shoprec` and for `spark-submit`."""

from shoprec.cli import main

if __name__ == "__main__":
    main()

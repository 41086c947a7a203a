"""Entry point for `python -m hiremart` and `spark-submit`."""

from hiremart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

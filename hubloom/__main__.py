"""Run a job with ``python -m hubloom`` or ``spark-submit hubloom/__main__.py``."""

from hubloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

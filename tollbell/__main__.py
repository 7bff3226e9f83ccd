"""Entry point for `python -m tollbell` and spark-submit."""

from tollbell.cli import main

if __name__ == "__main__":
    main()

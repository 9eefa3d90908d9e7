"""Entry point for ``python -m tallyport`` and ``spark-submit``."""

from tallyport.cli import main

if __name__ == "__main__":
    main()

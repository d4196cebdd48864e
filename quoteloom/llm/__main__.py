"""Entry point for `python -m quoteloom.llm` and `spark-submit`."""

from quoteloom.llm.cli import main

if __name__ == "__main__":
    main()

"""Entry point for the corpus CLI, run with `python -m chainloom.llm` or `spark-submit`."""

from chainloom.llm.commands import main

if __name__ == "__main__":
    main()

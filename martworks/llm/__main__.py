"""Entry point for running a corpus job with ``python -m martworks.llm`` or ``spark-submit``."""

from martworks.llm.cli import main

if __name__ == "__main__":
    main()

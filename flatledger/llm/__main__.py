"""Entry point for ``python -m flatledger.llm`` and for ``spark-submit``."""

from flatledger.llm.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point. Also works with spark-submit."""

from cardcensus.llm.cli import main

if __name__ == "__main__":
    main()

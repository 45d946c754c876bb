"""Entry point for ``python -m lossloom.llm``."""

from lossloom.llm.cli import main

if __name__ == "__main__":
    main()

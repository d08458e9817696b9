"""Entry point for ``python -m atrium.llm``."""

from atrium.llm.cli import main

if __name__ == "__main__":
    main()

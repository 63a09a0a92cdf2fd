"""Entry point for ``python -m rxmill``."""

from rxmill.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m starforge``."""

from starforge.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point: ``python -m panelfolio --help``."""

from panelfolio.cli import main

if __name__ == "__main__":
    main()

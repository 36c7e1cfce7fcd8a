"""CLI entry point: `python -m flowlens --help`."""

from flowlens.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for ``python -m starload``, also usable as the ``spark-submit`` application file."""

from starload.cli import main

if __name__ == "__main__":
    main()

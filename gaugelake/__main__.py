"""CLI entry point: ``python -m gaugelake --help``."""

from gaugelake.cli import main

raise SystemExit(main())

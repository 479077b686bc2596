"""CLI entry point for `python -m keelson`."""

from keelson.cli import main

raise SystemExit(main())

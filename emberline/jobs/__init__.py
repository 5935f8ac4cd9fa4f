"""End-to-end jobs that process files. Each module exposes a ``main`` CLI entry point."""

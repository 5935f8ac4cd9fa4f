"""Readers and writers for raw files, archived tables, exports and incremental batch tables."""

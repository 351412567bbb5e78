"""Readers and writers: declared-schema table scans, CSV lookups and index sinks."""

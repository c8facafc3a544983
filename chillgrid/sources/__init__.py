"""Readers and writers: declared schemas, table folders, landing zones, CSV lookups."""

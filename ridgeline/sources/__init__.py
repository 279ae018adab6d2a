"""Declared schemas, readers and writers."""

from ridgeline.sources.tables import (SCHEMAS, read_table, write_table, write_splits,
                                      read_written, nan_to_null)

__all__ = ["SCHEMAS", "read_table", "write_table", "write_splits", "read_written", "nan_to_null"]

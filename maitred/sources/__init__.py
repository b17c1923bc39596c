"""Reading raw tables and storing the tables the jobs write."""

from maitred.sources.tables import (Database, apply_defaults, blanks_to_null, conform,
                                    messages, read_table)
from maitred.sources.store import TableStore

__all__ = ["Database", "TableStore", "apply_defaults", "blanks_to_null", "conform",
           "messages", "read_table"]

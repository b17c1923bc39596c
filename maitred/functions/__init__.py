"""Column expressions shared by the jobs."""

from maitred.functions.columns import (
    char_len, format_minutes, format_seconds, line_value, month_of, person_id_ok,
    to_money, venue_id, venue_kind, has_single_venue,
)

__all__ = ["char_len", "format_minutes", "format_seconds", "has_single_venue", "line_value",
           "month_of", "person_id_ok", "to_money", "venue_id", "venue_kind"]

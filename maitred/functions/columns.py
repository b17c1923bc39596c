"""Built-in column expressions for the shapes, formats and money rules of the data.

All of them are plain Spark SQL expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from maitred.schema import WIDE_MONEY

# A person id is six ASCII digits, a slash and four ASCII digits, as a whole:
# \A and \z anchor the ends, so a trailing newline or blank fails.
PERSON_ID_PATTERN = r"\A[0-9]{6}/[0-9]{4}\z"


def person_id_ok(c: Column) -> Column:
    """True when the id has the required shape; only the shape is tested."""
    return c.rlike(PERSON_ID_PATTERN)


def char_len(c: Column) -> Column:
    """Length in Unicode code points; a newline counts."""
    return F.char_length(c)


def format_seconds(c: Column) -> Column:
    """A zoneless time shown to the second, NULL stays NULL."""
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def format_minutes(c: Column) -> Column:
    """A zoneless time shown to the minute, seconds dropped."""
    return F.date_format(c, "yyyy-MM-dd HH:mm")


def month_of(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def to_money(c: Column) -> Column:
    """Computed money as decimal(18,2)."""
    return c.cast(WIDE_MONEY)


def line_value(quantity: Column, price: Column) -> Column:
    """quantity times price, exact, NULL when either is NULL."""
    return to_money(quantity.cast("decimal(20,0)") * price)


def has_single_venue(table_id: Column, lounge_id: Column) -> Column:
    """Exactly one of the two venue columns is set."""
    return table_id.isNull() != lounge_id.isNull()


def venue_kind(table_id: Column, lounge_id: Column) -> Column:
    """'table' or 'lounge' for a row naming exactly one venue, else NULL."""
    return (F.when(table_id.isNotNull() & lounge_id.isNull(), F.lit("table"))
            .when(table_id.isNull() & lounge_id.isNotNull(), F.lit("lounge")))


def venue_id(table_id: Column, lounge_id: Column) -> Column:
    """The id of the single venue a row names, else NULL."""
    return (F.when(table_id.isNotNull() & lounge_id.isNull(), table_id)
            .when(table_id.isNull() & lounge_id.isNotNull(), lounge_id))

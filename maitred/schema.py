"""Declared schemas of the operations database and its rules.

The schemas are given explicitly and never inferred.  Integer ids are 64-bit,
money is ``decimal(10,2)`` and times are zoneless ``timestamp_ntz`` values.
Batch tables (orders, order lines, booking requests, sign-ups) carry ``seq``,
the arrival number of a message; two rows with the same ``seq`` are copies of
one message.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STR = T.StringType()
LONG = T.LongType()
MONEY = T.DecimalType(10, 2)
# Computed money: wide enough for sums of many lines, still exact.
WIDE_MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "person": _schema(("person_id", STR), ("name", STR), ("tel", STR), ("email", STR)),
    "guest": _schema(("person_id", STR), ("loyalty_tier", STR)),
    "staff": _schema(("person_id", STR), ("position", STR)),
    "dining_table": _schema(("table_id", LONG), ("capacity", LONG)),
    "lounge": _schema(("lounge_id", LONG), ("capacity", LONG), ("services", STR)),
    "product": _schema(("product_id", STR), ("name", STR), ("price", MONEY)),
    "tab": _schema(("tab_id", LONG), ("table_id", LONG), ("lounge_id", LONG),
                   ("total_sum", MONEY)),
    "tab_order": _schema(("seq", LONG), ("order_id", LONG), ("date_time", TS),
                         ("tab_id", LONG), ("employee_id", STR)),
    "order_item": _schema(("order_id", LONG), ("product_id", STR), ("quantity", LONG),
                          ("seq", LONG)),
    "reservation": _schema(("seq", LONG), ("reservation_id", LONG), ("date_time", TS),
                           ("number_of_persons", LONG), ("duration", LONG),
                           ("customer_id", STR), ("table_id", LONG), ("lounge_id", LONG)),
    "signup": _schema(("seq", LONG), ("person_id", STR), ("name", STR), ("tel", STR),
                      ("email", STR), ("role", STR), ("position", STR),
                      ("loyalty_tier", STR)),
    "settlement": _schema(("tab_id", LONG), ("settled_at", TS)),
    "cancellation": _schema(("seq", LONG), ("reservation_id", LONG)),
}

# The ten tables of the database proper, parents before children.
DATABASE_TABLES = ("person", "guest", "staff", "dining_table", "lounge", "product",
                   "tab", "tab_order", "order_item", "reservation")

# Tables whose rows are messages identified by ``seq``.
MESSAGE_TABLES = frozenset({"tab_order", "order_item", "reservation", "signup",
                            "cancellation"})

# Primary key of each database table.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "person": ("person_id",),
    "guest": ("person_id",),
    "staff": ("person_id",),
    "dining_table": ("table_id",),
    "lounge": ("lounge_id",),
    "product": ("product_id",),
    "tab": ("tab_id",),
    "tab_order": ("order_id",),
    "order_item": ("order_id", "product_id"),
    "reservation": ("reservation_id",),
}


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``table.column`` must match ``parent.parent_column``."""

    table: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


# The eleven references of the database.  NULL references always pass.
REFERENCES: tuple[Reference, ...] = (
    Reference("guest", "person_id", "person", "person_id"),
    Reference("staff", "person_id", "person", "person_id"),
    Reference("reservation", "customer_id", "guest", "person_id"),
    Reference("reservation", "table_id", "dining_table", "table_id"),
    Reference("reservation", "lounge_id", "lounge", "lounge_id"),
    Reference("tab", "table_id", "dining_table", "table_id"),
    Reference("tab", "lounge_id", "lounge", "lounge_id"),
    Reference("tab_order", "tab_id", "tab", "tab_id"),
    Reference("tab_order", "employee_id", "staff", "person_id"),
    Reference("order_item", "order_id", "tab_order", "order_id"),
    Reference("order_item", "product_id", "product", "product_id"),
)

# Declared text lengths, in characters (Unicode code points).
LENGTH_BOUNDS: dict[str, dict[str, int]] = {
    "person": {"person_id": 11, "name": 20, "tel": 15, "email": 50},
    "guest": {"loyalty_tier": 20},
    "staff": {"position": 20},
    "lounge": {"services": 50},
    "product": {"product_id": 9, "name": 20},
    "order_item": {"product_id": 50},
}

# Columns that must not be NULL beyond the keys.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "tab_order": ("tab_id",),
    "order_item": ("quantity",),
}

# Tables whose rows name a venue: exactly one of table_id and lounge_id is set.
VENUE_TABLES = ("tab", "reservation")

# Error codes of the booking conflict rule, per venue kind.
TABLE_CONFLICT_CODE = -20020
LOUNGE_CONFLICT_CODE = -20021

"""Validated loading of the ten database tables.

Each raw table is read with its declared schema, empty strings become NULL,
copies of a message collapse into one, and every row is tested against the
table's rules in a fixed order; the first broken rule rejects it:

    not_null, person_id, venue, bounds, fk, pk

Parents are validated before children, so a reference is checked against
the *accepted* rows of its parent table.  Among rows that pass every other
rule, the first row of a key (lowest seq, else earliest in the file) is
accepted and later ones break pk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maitred.functions import char_len, person_id_ok
from maitred.operators.checks import first_rule, key_text
from maitred.schema import (DATABASE_TABLES, LENGTH_BOUNDS, MESSAGE_TABLES, NOT_NULL,
                            PRIMARY_KEYS, REFERENCES, VENUE_TABLES)
from maitred.session import materialize
from maitred.sources import blanks_to_null, messages


def _any(conds: list[Column]) -> Column | None:
    return reduce(lambda a, b: a | b, conds) if conds else None


def validate_table(name: str, raw: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """Rows of one raw table with ``rule`` (NULL when accepted) and ``_order``."""
    df = blanks_to_null(raw)
    if name in MESSAGE_TABLES:
        df = messages(df).withColumn("_order", F.col("seq"))
    else:
        # Position in the file decides between rows of tables without seq.
        df = df.withColumn("_order", F.monotonically_increasing_id())
    rules: list[tuple[str, Column]] = []
    nn = _any([F.col(c).isNull() for c in NOT_NULL.get(name, ())])
    if nn is not None:
        rules.append(("not_null", nn))
    if name == "person":
        rules.append(("person_id", ~F.coalesce(person_id_ok(F.col("person_id")), F.lit(False))))
    if name in VENUE_TABLES:
        rules.append(("venue", F.col("table_id").isNull() == F.col("lounge_id").isNull()))
    bounds = _any([char_len(F.col(c)) > F.lit(n) for c, n in LENGTH_BOUNDS.get(name, {}).items()])
    if bounds is not None:
        rules.append(("bounds", bounds))
    fk = []
    for i, ref in enumerate(r for r in REFERENCES if r.table == name):
        flag = f"_fk{i}"
        parents = (accepted[ref.parent].select(F.col(ref.parent_column).alias(ref.column))
                   .where(F.col(ref.column).isNotNull()).distinct()
                   .withColumn(flag, F.lit(True)))
        df = df.join(parents, ref.column, "left")
        fk.append(F.col(ref.column).isNotNull() & F.col(flag).isNull())
    if fk:
        rules.append(("fk", _any(fk)))
    df = materialize(df.withColumn("rule", first_rule(rules) if rules
                                   else F.lit(None).cast("string")))
    key = PRIMARY_KEYS[name]
    key_null = _any([F.col(c).isNull() for c in key])
    passing = df.where(F.col("rule").isNull() & ~key_null)
    first = passing.groupBy(*key).agg(F.min("_order").alias("_first"))
    df = df.join(first, list(key), "left")
    null_is_pk = F.lit(False) if name == "tab_order" else key_null
    pk = null_is_pk | (~key_null & (F.col("_order") > F.col("_first")))
    df = df.withColumn("rule", F.when(F.col("rule").isNull() & pk, F.lit("pk"))
                       .otherwise(F.col("rule")))
    return df.drop(*[c for c in df.columns if c.startswith("_fk")], "_first")


def validate_database(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Validate the given tables, parents first; each result is checkpointed so a
    child's references meet a materialized parent.  ``raw`` holds the parents of each."""
    accepted: dict[str, DataFrame] = {}
    decided: dict[str, DataFrame] = {}
    for name in filter(raw.__contains__, DATABASE_TABLES):
        checked = validate_table(name, raw[name], accepted).checkpoint()
        decided[name] = checked
        accepted[name] = checked.where(F.col("rule").isNull())
    return decided


def quarantine(decided: dict[str, DataFrame]) -> DataFrame:
    """Every rejected row: table, rule, its seq (batch tables) and its key."""
    frames = []
    for name, df in decided.items():
        seq = F.col("seq") if "seq" in df.columns else F.lit(None).cast("bigint")
        frames.append(df.where(F.col("rule").isNotNull())
                      .select(F.lit(name).alias("table_name"), "rule", seq.alias("seq"),
                              key_text(PRIMARY_KEYS[name]).alias("key")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def append_rows(name: str, batch: DataFrame, current: dict[str, DataFrame]) -> DataFrame:
    """Check a batch of new rows for table ``name`` against the current tables.

    The rules are those of the load (not_null, person_id, venue, bounds, fk,
    pk); references are checked against the current parent tables, and a key
    already held by the current table breaks pk like an earlier row of the
    batch.  Returns the batch rows with ``rule`` (NULL for rows to append)."""
    checked = validate_table(name, batch, current)
    key = list(PRIMARY_KEYS[name])
    held = (current[name].select(*key).where(~_any([F.col(c).isNull() for c in key]))
            .join(checked.select(*key).distinct(), key, "left_semi").distinct()
            .withColumn("_held", F.lit(True)))
    checked = checked.join(held, key, "left")
    return (checked.withColumn("rule", F.when(F.col("rule").isNull() & F.col("_held"),
                                              F.lit("pk")).otherwise(F.col("rule")))
            .drop("_held", "_order"))

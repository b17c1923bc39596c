"""Adding order lines to tabs in arrival order without passing a highest total.

A line that would take its tab's total beyond the limit is skipped, and later lines
that fit still count, so each decision depends on the ones before it.  Lines are
decided in steps, each for all tabs at once.  In a step, a line is *small* if it
fits wherever the total stands within half of the room that the tab has left, up or
down.  Small lines all count, so totals are running sums, computed in parallel over
ranges of ``seq``; any other line can be tested against the running sum at its place.
A tab's step ends with the first line that takes the total out of that half, or with
the first line that is not small and fits.  Either way the room has at least halved if
no values are negative: a tab is done after some 35 steps, however many lines it
has, and a tab far from its limit after one.  Negative values can give room back, which
costs further steps.  So after each step, one task per tab decides some open lines in turn: all
of them if a range could hold them, else those in the tab's first open range.  A tab therefore
never takes more steps than its lines have ranges.

Most tabs can't reach the limit, even if all their lines counted.  There the usual rules
decide alone, and one running sum per tab gives the totals without any step.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maitred.functions import line_value
from maitred.operators.ingest import check_lines
from maitred.operators.keys import ROWS_PER_BUCKET, in_ranges
from maitred.schema import WIDE_MONEY
from maitred.session import materialize

KEY = ["order_id", "product_id"]
# A tab's lines, or those of one order and product, are spread over ranges of seq.
SPOT = ["tab_id", "_bucket"]
# Up to so many tabs near their limit are sent to every task.
TABS_IN_MEMORY = 100_000


def limit_lines(batch: DataFrame, tab_order: DataFrame, product: DataFrame, tab: DataFrame,
                max_total: str, stored_lines: DataFrame | None = None,
                rows_per_range: int = ROWS_PER_BUCKET) -> DataFrame:
    """Every line message with status, rule and ``total_after``.

    To the rules of ``check_lines`` comes ``limit``: the tab's total would be above
    ``max_total`` or below its negative.  Only accepted lines make a later one of the same
    order and product a repeat.  ``tab_id`` is NULL unless ``tab`` holds it; such lines have
    no limit.  A line without price makes the total NULL, and a NULL total has no limit."""
    known = tab.select("tab_id", F.col("total_sum").cast(WIDE_MONEY).alias("_total")) \
        .dropDuplicates(["tab_id"])
    checked = check_lines(batch, tab_order, product, stored_lines)
    checked = (checked.join(known.withColumn("_known", F.col("tab_id")), "tab_id", "left")
               .withColumn("tab_id", F.col("_known")).drop("_known"))
    taken = F.lit(False)
    if stored_lines is not None:
        stored = stored_lines.select(*KEY).distinct().withColumn("_stored", F.lit(True))
        checked, taken = checked.join(stored, KEY, "left"), F.col("_stored").isNotNull()
    checked = materialize(checked.withColumn("_taken", taken))
    limited = F.col("tab_id").isNotNull() & (F.col("rule").isNull() | (F.col("rule") == "pk"))
    columns = [*KEY, "quantity", "seq", "tab_id", "price", "rule", "total_after"]
    decided = (checked.where(~limited).withColumn("total_after", F.lit(None).cast(WIDE_MONEY))
               .select(*columns))
    lines = checked.where(limited).withColumn("_value", line_value(F.col("quantity"), F.col("price")))
    near = materialize(_near_limit(lines, F.lit(max_total).cast(WIDE_MONEY), rows_per_range))
    if near.count() <= TABS_IN_MEMORY:
        near = F.broadcast(near)
    decided = decided.unionByName(
        _running_totals(lines.join(near, "tab_id", "left_anti")).select(*columns))
    lines = in_ranges(materialize(lines.join(near, "tab_id", "left_semi").drop("_total")), "seq",
                      rows_per_range)
    totals = known
    while not lines.isEmpty():
        step = materialize(_step(lines, totals, F.lit(max_total).cast(WIDE_MONEY)))
        open_ = F.coalesce(F.col("seq") > F.col("_stop.seq"), F.lit(False))
        decided = decided.unionByName(step.where(~open_).select(*columns))
        won = F.coalesce(F.col("_first") <= F.col("_stop.seq"), F.lit(False)) | (
            F.struct(*KEY) == F.struct(*[F.col(f"_stop.{k}") for k in KEY]))
        lines = (step.where(open_).withColumn("_taken", F.col("_taken") | won)
                 .withColumn("_total", F.col("_stop.total")).drop("_stop", "_first", "total_after"))
        if lines.isEmpty():
            break
        tabs = lines.groupBy("tab_id").agg(F.count(F.lit(1)).alias("_open"),
                                           F.min("_bucket").alias("_next"))
        now = (F.col("_open") <= rows_per_range) | (F.col("_bucket") == F.col("_next"))
        lines = materialize(lines.join(
            lines.select(*SPOT).distinct().join(tabs, "tab_id").select(*SPOT, now.alias("_now")),
            SPOT))
        turn = materialize(_in_turn(lines.where("_now"), max_total, decided.schema))
        decided, lines = decided.unionByName(turn), lines.where("not _now").drop("_now")
        if lines.isEmpty():
            break
        accepted = turn.where(F.col("rule").isNull())
        last = accepted.groupBy("tab_id").agg(F.max(F.struct("seq", "total_after")).alias("_last"))
        totals = materialize(
            lines.groupBy("tab_id").agg(F.first("_total").alias("_total"))
            .join(last, "tab_id", "left")
            .select("tab_id", F.when(F.col("_last").isNotNull(), F.col("_last.total_after"))
                    .otherwise(F.col("_total")).alias("_total")))
        won = accepted.select(*KEY).distinct().withColumn("_won", F.lit(True))
        lines = (lines.drop("_total").join(won, KEY, "left")
                 .withColumn("_taken", F.col("_taken") | F.col("_won").isNotNull()).drop("_won"))
    return decided.withColumn("status", F.when(F.col("rule").isNull(), F.lit("accepted"))
                              .otherwise(F.lit("rejected")))


def _near_limit(lines: DataFrame, top, max_lines: int) -> DataFrame:
    """The tabs that their lines could take to the limit, or that have over ``max_lines``."""
    most = F.abs("_total") + F.coalesce("_most", F.lit(0))
    return (lines.groupBy("tab_id", "_total").agg(F.sum(F.abs("_value")).alias("_most"),
                                                  F.count(F.lit(1)).alias("_lines"))
            .where((F.col("_lines") > max_lines) | (most > top)).select("tab_id"))


def _running_totals(lines: DataFrame) -> DataFrame:
    """Lines with ``total_after``, the tab's total after each line that breaks no rule."""
    so_far = Window.partitionBy("tab_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    counts, value = F.col("rule").isNull(), F.col("_value")
    added = F.coalesce(F.sum(F.when(counts, value)).over(so_far), F.lit(0))
    unpriced = F.max(counts & value.isNull()).over(so_far)
    return lines.withColumn("total_after", F.when(
        counts & ~unpriced, (F.col("_total") + added).cast(WIDE_MONEY)))


def _in_turn(lines: DataFrame, max_total: str, schema) -> DataFrame:
    """Decide the lines of each tab one after the other."""

    def work(table: pa.Table) -> pa.Table:
        from decimal import Decimal

        table, top = table.sort_by("seq"), Decimal(max_total)
        total = table.column("_total")[0].as_py()
        taken, rules, totals = set(), [], []
        names = ("order_id", "product_id", "_taken", "_value")
        for order, product, repeat, value in zip(*(table.column(n).to_pylist() for n in names)):
            after = None if total is None or value is None else total + value
            rule = ("pk" if repeat or (order, product) in taken
                    else "limit" if after is not None and abs(after) > top else None)
            if rule is None:
                taken.add((order, product))
                total = after
            rules.append(rule)
            totals.append(after if rule is None else None)
        found = {"rule": pa.array(rules, pa.string()),
                 "total_after": pa.array(totals, pa.decimal128(18, 2))}
        return pa.table({n: found[n] if n in found else table.column(n) for n in schema.names})

    return lines.groupBy("tab_id").applyInArrow(work, schema)


def _step(lines: DataFrame, totals: DataFrame, top) -> DataFrame:
    """Lines with ``rule`` and ``total_after``, right up to the tab's ``_stop`` (NULL: all)."""
    total, value, seq = F.col("_total"), F.col("_value"), F.col("seq")
    spots = lines.select(*SPOT).distinct().join(totals, "tab_id")
    small = (total.isNull() | value.isNull()
             | ((F.abs(total) <= top) & (value * 2 <= top - total) & (value * 2 >= -top - total)))
    rows = lines.join(spots, SPOT).withColumn("_small", small)
    # The first small line of an order and product counts; later ones are repeats.
    firsts = (rows.groupBy("_bucket", *KEY)
              .agg(F.min(F.when(F.col("_small") & ~F.col("_taken"), seq)).alias("_first"))
              .withColumn("_first", F.min("_first").over(Window.partitionBy(*KEY))))
    repeat = F.col("_taken") | F.coalesce(F.col("_first") < seq, F.lit(False))
    rows = materialize(rows.join(firsts, ["_bucket", *KEY]).withColumn("_repeat", repeat))

    adds = F.when(F.col("_small") & ~F.col("_repeat"), value)
    before = Window.partitionBy("tab_id").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = rows.groupBy(*SPOT).agg(F.sum(adds).alias("_sum")).select(
        *SPOT, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carry"))
    so_far = Window.partitionBy(*SPOT).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    running = total + F.col("_carry") + F.coalesce(F.sum(adds).over(so_far), F.lit(0))
    after = F.when(F.col("_small"), F.when(value.isNotNull(), running)).otherwise(running + value)
    rows = rows.join(carried, SPOT).withColumn("total_after", after.cast(WIDE_MONEY)).drop("_carry")

    after = F.col("total_after")
    leaves = after.isNull() | (after * 2 > total + top) | (after * 2 < total - top)
    stops = total.isNotNull() & ~F.col("_repeat") & F.when(F.col("_small"), leaves).otherwise(
        F.abs(after) <= top)
    stop = rows.where(stops).groupBy("tab_id").agg(
        F.min(F.struct("seq", after.alias("total"), *KEY)).alias("_stop"))
    rows = rows.join(rows.select(*SPOT).distinct().join(stop, "tab_id", "left"), SPOT)
    fits = F.col("_small") | F.coalesce(seq == F.col("_stop.seq"), F.lit(False))
    rule = F.when(F.col("_repeat"), F.lit("pk")).when(~fits, F.lit("limit"))
    return (rows.withColumn("rule", rule)
            .withColumn("total_after", F.when(F.col("rule").isNull(), after))
            .drop("_small", "_repeat"))

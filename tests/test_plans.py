"""Plan shapes: pushed filters, no pair-producing joins, Python only where needed."""

import pytest
from pyspark.sql import functions as F

from frames import normalized, spark_rows
from maitred.plans import admission, billing, bookings, checks, ingest, people, products


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("job", [
    billing.tab_totals_by_venue, billing.daily_venue_revenue, billing.revenue_rollup,
    billing.tab_overview, billing.tab_line_items, products.product_sales,
    products.frequently_bought_together, products.top_products_per_month,
    products.employee_monthly_sales_rank, people.order_log, bookings.reservation_schedule,
    checks.check_foreign_keys, checks.check_primary_keys, ingest.tab_total_reconciliation,
])
def test_no_nested_loops_or_python(spark, root, job):
    text = plan(job(spark, root))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_product_filter_reaches_the_scan(spark, root):
    text = plan(products.items_for_product(spark, root))
    assert "PushedFilters: [IsNotNull(product_id), EqualTo(product_id,000000008)]" in text


def test_day_filter_reaches_the_scan(spark, root):
    text = plan(people.staff_orders_on_day(spark, root))
    assert "GreaterThanOrEqual(date_time" in text and "LessThanOrEqual(date_time" in text


def test_scans_read_only_needed_columns(spark, root):
    text = plan(billing.tab_overview(spark, root))
    assert "ReadSchema: struct<seq:bigint,order_id:bigint,tab_id:bigint>" in text


def test_overlap_audit_is_an_equi_join(spark, root):
    text = plan(admission.booking_overlap_audit(spark, root))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_clustered_lines_keep_one_product_together(spark, root):
    out = products.cluster_items_by_product(spark, root, partitions=16)
    files = out.select(F.input_file_name().alias("f")).distinct().count()
    holding = (out.where(F.col("product_id") == "000000008")
               .select(F.input_file_name().alias("f")).distinct().count())
    assert files >= 8 and holding <= 2
    raw = spark.read.parquet(f"{root}/order_item.parquet")
    assert normalized(spark_rows(out)) == normalized(spark_rows(raw.select(*out.columns)))


def test_a_hot_employee_spreads_over_tasks(spark):
    from maitred.plans.common import join_spread

    # Made-up messages: one account holds most of them, and every message arrives twice.
    messages = (spark.range(4000).union(spark.range(4000))
                .select(F.col("id").alias("seq"),
                        F.when(F.col("id") % 10 > 0, "kiosk").otherwise("other").alias("who")))
    names = spark.createDataFrame([("kiosk", "K"), ("other", "O")], "who string, name string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_spread(messages, names, "who")
        sizes = [r["count"] for r in joined.where("who = 'kiosk'")
                 .groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 3600 and max(sizes) < 1800

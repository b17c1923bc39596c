"""Product sales figures: units, distinct orders and line counts per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maitred.sources import messages


def product_sales(product: DataFrame, order_item: DataFrame,
                  included: Column | None = None) -> DataFrame:
    """Every product with units sold and distinct orders over its lines.

    total_sold is the sum of non-NULL quantities (NULL with no such line);
    total_orders counts distinct non-NULL order ids (0 with none).  Lines of
    unknown products are ignored.  ``included``, a condition on the line
    messages, restricts the lines taken (for example a ``seq`` cut-off).

    Distinct orders are counted in two aggregation rounds: per (product,
    order), then per product.  Both rounds combine on the map side, so a
    product with a large share of all lines is summed by many tasks.
    """
    lines = messages(order_item)
    if included is not None:
        lines = lines.where(included)
    per_order = (lines.groupBy("product_id", "order_id")
                 .agg(F.sum("quantity").alias("units")))
    per_product = (per_order.groupBy("product_id")
                   .agg(F.sum("units").alias("total_sold"),
                        F.count("order_id").alias("total_orders")))
    return (product.select("product_id", "name", "price")
            .join(per_product, "product_id", "left")
            .select("product_id", "name", "price",
                    F.col("total_sold").cast("bigint").alias("total_sold"),
                    F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint")
                    .alias("total_orders")))


def price_band(price: Column, normal: float, expensive: float) -> Column:
    """'Expensive' from ``expensive``, 'Normal price' from ``normal``, else
    'Low cost', which also takes a NULL price."""
    return (F.when(price >= F.lit(expensive), F.lit("Expensive"))
            .when(price >= F.lit(normal), F.lit("Normal price"))
            .otherwise(F.lit("Low cost")))

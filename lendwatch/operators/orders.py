"""Order-book and inventory analytics over shop_orders, order_items and inventory.

There are no foreign keys between these tables: lines may point at missing
orders or unknown products, and the operators state what happens to them.
Line value is ``price × quantity`` in exact decimals.  Line aggregates are
taken per order or per product before any join, so a hot order, customer or
product is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch.functions import exprs as X
from lendwatch.functions.windows import ordered_running
from lendwatch.operators.credit import ts_lit


def line_value():
    return F.col("price") * F.col("quantity")


def _lines_per_order(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum(line_value()).alias("total_value"),
    )


def customer_orders(orders: DataFrame, items: DataFrame, customer_ids: DataFrame | None = None) -> DataFrame:
    """Per order: amount, status, time, line count (0 if none) and line value (NULL if none)."""
    o = orders if customer_ids is None else orders.join(customer_ids.select("customer_id").distinct(), "customer_id", "left_semi")
    per_order = _lines_per_order(items.select("order_id", "price", "quantity"))
    return o.select("order_id", "customer_id", "amount", "status", "created_at").join(per_order, "order_id", "left").select(
        "order_id",
        "customer_id",
        "amount",
        "status",
        "created_at",
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        F.col("total_value").cast("decimal(38,2)").alias("total_value"),
    )


def low_stock(inv: DataFrame, min_stock: int = 10) -> DataFrame:
    """Products with stock strictly below ``min_stock`` (negative stock included)."""
    return inv.filter(F.col("stock") < min_stock).select("product_id", "stock", "last_updated")


def top_running_spend(
    orders: DataFrame,
    items: DataFrame,
    inv: DataFrame,
    min_amount: float = 50,
    n: int = 100,
    partitions: int | None = None,
) -> DataFrame:
    """Top ``n`` order lines by the customer's running spend over time.

    Orders above ``min_amount`` are joined to their lines and to stock; the
    running total per customer follows (created_at, order_id, item_id) and
    includes the line itself.  A busy customer's lines spread over several tasks.
    """
    bound = F.lit(str(min_amount)).cast("decimal(10,2)")
    o = orders.filter(F.col("amount") > bound).select("order_id", "customer_id", "amount", "created_at")
    joined = (
        o.join(items.select("item_id", "order_id", "product_id", "price", "quantity"), "order_id", "inner")
        .join(inv.select("product_id", "stock"), "product_id", "inner")
        .withColumn("line_value", line_value())
        .drop("price", "quantity")
    )
    run = ordered_running(
        joined,
        "customer_id",
        "created_at",
        ["order_id", "item_id"],
        "line_value",
        peers_share_total=False,
        partitions=partitions,
        total_type="decimal(38,2)",
    )
    top = X.top_n(
        run,
        [
            F.col("running_total").desc(),
            F.col("created_at").desc_nulls_last(),
            F.col("order_id").desc(),
            F.col("item_id").desc(),
        ],
        n,
    )
    return top.select("rank", "order_id", "customer_id", "amount", "item_id", "product_id", "stock", "running_total")


def item_totals(items: DataFrame) -> DataFrame:
    """Count and value of lines whose order id, product id and price are all positive."""
    return items.filter((F.col("order_id") > 0) & (F.col("product_id") > 0) & (F.col("price") > 0)).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(line_value()).cast("decimal(38,2)").alias("total_value"),
    )


def revenue_by_status(orders: DataFrame, items: DataFrame, as_of, days: int = 365) -> DataFrame:
    """Per order status: joined line rows and revenue of orders strictly after ``as_of − days``."""
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    o = orders.filter(F.col("created_at") > cutoff).select("order_id", "status")
    per_order = _lines_per_order(items.select("order_id", "price", "quantity"))
    return o.join(per_order, "order_id", "inner").groupBy("status").agg(
        F.sum("item_count").cast("bigint").alias("item_rows"),
        F.sum("total_value").cast("decimal(38,2)").alias("revenue"),
    )


def count_above(df: DataFrame, column: str, thresholds: list, label: str | None = None) -> DataFrame:
    """Rows strictly above each threshold, as ``(column_name, threshold, row_count)`` rows.

    One aggregate pass computes every threshold's count.
    """
    label = label or column
    aggs = [F.count_if(F.col(column) > F.lit(str(t)).cast("decimal(10,2)")).alias(f"c{i}") for i, t in enumerate(thresholds)]
    g = df.agg(*aggs)
    stacked = g.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(str(t)).cast("decimal(10,2)").alias("threshold"), F.col(f"c{i}").alias("row_count"))
                    for i, t in enumerate(thresholds)
                ]
            )
        ).alias("r")
    )
    return stacked.select(F.lit(label).alias("column_name"), "r.threshold", F.col("r.row_count").cast("bigint").alias("row_count"))


def movements_from_orders(orders: DataFrame, items: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Signed stock movements (``product_id``, ``quantity``): −quantity for lines of recent orders.

    Orders created in ``[as_of − days, as_of)`` count; lines of unknown orders are ignored.
    """
    end = ts_lit(as_of)
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    recent = orders.filter((F.col("created_at") >= start) & (F.col("created_at") < end)).select("order_id")
    return items.join(recent, "order_id", "left_semi").select("product_id", (-F.col("quantity")).alias("quantity"))


def adjust_inventory(inv: DataFrame, movements: DataFrame, as_of, stamp: bool = True) -> DataFrame:
    """Add signed movements to stock; stock may go negative, unknown products are ignored.

    With ``stamp`` a product that moved gets ``last_updated = as_of``.
    """
    per_product = movements.groupBy("product_id").agg(F.sum("quantity").alias("delta"), F.count(F.lit(1)).alias("moves"))
    j = inv.join(per_product, "product_id", "left")
    moved = F.col("moves").isNotNull()
    return j.select(
        "product_id",
        (F.col("stock") + F.coalesce(F.col("delta"), F.lit(0))).cast("int").alias("stock"),
        (F.when(moved, ts_lit(as_of)).otherwise(F.col("last_updated")) if stamp else F.col("last_updated")).alias(
            "last_updated"
        ),
    )

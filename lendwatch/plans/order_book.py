"""Order-book and inventory jobs, with reference SQL for each report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwatch.operators import orders as O
from lendwatch.sources import schemas
from lendwatch.sources.tables import new_output_dir, read_table, write_and_reload

#: Business as-of time of the extracts.
AS_OF = "2027-01-01 00:00:00"

CUSTOMER_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.amount, o.status, o.created_at,
       COUNT(i.item_id) AS item_count, CAST(SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS total_value
FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.order_id
GROUP BY ALL
"""


def customer_orders(spark: SparkSession, base: str) -> DataFrame:
    """Per shop order: amount, status, time, number of lines and total line value."""
    return O.customer_orders(read_table(spark, base, "shop_orders"), read_table(spark, base, "order_items"))


LOW_STOCK_SQL = "SELECT product_id, stock, last_updated FROM inventory WHERE stock < 10"


def low_stock(spark: SparkSession, base: str) -> DataFrame:
    """Products whose stock is below 10."""
    return O.low_stock(read_table(spark, base, "inventory"), 10)


TOP_RUNNING_SPEND_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY running_total DESC, created_at DESC, order_id DESC, item_id DESC) AS INTEGER) AS rank,
       order_id, customer_id, amount, item_id, product_id, stock, running_total
FROM (
  SELECT o.order_id, o.customer_id, o.amount, o.created_at, i.item_id, i.product_id, v.stock,
         CAST(SUM(i.price * i.quantity) OVER (PARTITION BY o.customer_id ORDER BY o.created_at, o.order_id, i.item_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total
  FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id JOIN inventory v ON v.product_id = i.product_id
  WHERE o.amount > 50
)
ORDER BY running_total DESC, created_at DESC, order_id DESC, item_id DESC
LIMIT 100
"""


def top_running_spend(spark: SparkSession, base: str) -> DataFrame:
    """Top 100 order lines by each customer's running spend over time."""
    return O.top_running_spend(
        read_table(spark, base, "shop_orders"), read_table(spark, base, "order_items"), read_table(spark, base, "inventory")
    )


ITEM_TOTALS_SQL = """
SELECT COUNT(*) AS line_count, CAST(SUM(price * quantity) AS DECIMAL(38,2)) AS total_value
FROM order_items WHERE order_id > 0 AND product_id > 0 AND price > 0
"""


def item_totals(spark: SparkSession, base: str) -> DataFrame:
    """Count and value of order lines with positive order, product and price."""
    return O.item_totals(read_table(spark, base, "order_items"))


REVENUE_BY_STATUS_SQL = f"""
SELECT o.status, COUNT(*) AS item_rows, CAST(SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS revenue
FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
WHERE o.created_at > TIMESTAMP '{AS_OF}' - INTERVAL 365 DAY
GROUP BY o.status
"""


def revenue_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Order lines and revenue per order status over the last year."""
    return O.revenue_by_status(read_table(spark, base, "shop_orders"), read_table(spark, base, "order_items"), AS_OF, 365)


COUNT_ABOVE_SQL = """
SELECT 'shop_orders.amount' AS column_name, CAST(t AS DECIMAL(10,2)) AS threshold,
       (SELECT COUNT(*) FROM shop_orders WHERE amount > t) AS row_count
FROM (VALUES (25), (50), (75)) v(t)
UNION ALL
SELECT 'order_items.price', CAST(t AS DECIMAL(10,2)), (SELECT COUNT(*) FROM order_items WHERE price > t)
FROM (VALUES (10), (25), (40)) v(t)
"""


def count_above(spark: SparkSession, base: str) -> DataFrame:
    """Row counts above fixed thresholds for order amount (25, 50, 75) and line price (10, 25, 40)."""
    a = O.count_above(read_table(spark, base, "shop_orders"), "amount", [25, 50, 75], "shop_orders.amount")
    b = O.count_above(read_table(spark, base, "order_items"), "price", [10, 25, 40], "order_items.price")
    return a.unionByName(b)


ADJUST_INVENTORY_SQL = f"""
SELECT v.product_id, CAST(v.stock + COALESCE(m.delta, 0) AS INTEGER) AS stock,
       CASE WHEN m.product_id IS NOT NULL THEN TIMESTAMP '{AS_OF}' ELSE v.last_updated END AS last_updated
FROM inventory v LEFT JOIN (
  SELECT i.product_id, SUM(-i.quantity) AS delta
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
  WHERE o.created_at >= TIMESTAMP '{AS_OF}' - INTERVAL 7 DAY AND o.created_at < TIMESTAMP '{AS_OF}'
  GROUP BY i.product_id
) m ON m.product_id = v.product_id
"""


def adjust_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Apply the last week's order lines as stock movements and write the adjusted inventory.

    The new inventory version is written to a fresh folder under the shared
    folder and the written table is returned.
    """
    orders = read_table(spark, base, "shop_orders")
    items = read_table(spark, base, "order_items")
    moves = O.movements_from_orders(orders, items, AS_OF, 7)
    adjusted = O.adjust_inventory(read_table(spark, base, "inventory"), moves, AS_OF, stamp=True)
    out = new_output_dir(spark, "adjust_inventory")
    return write_and_reload(adjusted, f"{out}/inventory.parquet", schemas.INVENTORY)

"""Order-book jobs against their reference SQL."""

from __future__ import annotations

import pytest

from lendwatch.plans import order_book as B
from tests.compare import assert_same

CASES = [
    (B.customer_orders, B.CUSTOMER_ORDERS_SQL, ["order_id"]),
    (B.low_stock, B.LOW_STOCK_SQL, None),
    (B.top_running_spend, B.TOP_RUNNING_SPEND_SQL, ["rank"]),
    (B.item_totals, B.ITEM_TOTALS_SQL, None),
    (B.revenue_by_status, B.REVENUE_BY_STATUS_SQL, None),
    (B.count_above, B.COUNT_ABOVE_SQL, None),
    (B.adjust_inventory, B.ADJUST_INVENTORY_SQL, ["product_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_order_job_matches_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql, key)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_running_spend_with_split_customers(spark, request, which):
    """Busy customers split into time buckets give the same top lines."""
    from lendwatch.operators import orders as O
    from lendwatch.sources.tables import read_table

    base = request.getfixturevalue(which)
    got = O.top_running_spend(
        read_table(spark, base, "shop_orders"),
        read_table(spark, base, "order_items"),
        read_table(spark, base, "inventory"),
        partitions=9,
    )
    assert_same(got, base, B.TOP_RUNNING_SPEND_SQL, ["rank"])

"""Operators without a job of their own: conform, metric merge, queues and keyed lookups."""

from __future__ import annotations

import datetime as dt
import json

from lendwatch.functions import exprs as X
from lendwatch.operators import credit as C
from lendwatch.operators import metrics as M
from lendwatch.sources.conform import conform
from lendwatch.sources.tables import read_table

AS_OF = "2027-01-01 00:00:00"


def test_conform_maps_pascal_case_and_fills_defaults(spark):
    # Made-up order rows in the other dialect's column names.
    src = spark.createDataFrame(
        [(1, 7, "12.50", None), (2, 8, "3.00", "completed")], "OrderID long, CustomerID long, TotalAmount string, Status string"
    )
    out = conform(src, "shop_orders", AS_OF)
    assert out.columns == ["order_id", "customer_id", "amount", "status", "created_at"]
    rows = sorted(out.collect())
    assert str(rows[0]["amount"]) == "12.50" and rows[0]["status"] is None  # an explicit NULL stays NULL
    assert rows[1]["created_at"] == dt.datetime(2027, 1, 1)  # an omitted column takes its default
    omitted = conform(src.drop("Status"), "shop_orders", AS_OF)
    assert {r["status"] for r in omitted.collect()} == {"pending"}


def test_merge_metrics_labels_and_names(spark):
    """Label values with commas, equals signs and quotes survive (statement text made up for the test)."""
    text = 'SELECT b, a, a FROM t WHERE x = "1"'
    at = dt.datetime(2026, 12, 30)
    feed = spark.createDataFrame(
        [("sqlserver.query.count", {"query_text": text, "instance": "a"}, at, 1.0),
         ("sqlserver.queryable", {"instance": "a"}, at, 2.0),
         ("sqlserver.query", {"instance": "b", "env": "own"}, at, None)],
        "metric string, labels map<string,string>, ts timestamp_ntz, value double",
    )
    res = spark.createDataFrame([("a", "dbhost-a", "prod")], "instance string, host string, env string")
    out = M.merge_metrics([feed], res, families=["sqlserver.query"])
    got = {r["metric"]: (r["labels"], r["value"]) for r in out.withColumn("labels", X.label_json("labels")).collect()}
    named = {"env": "prod", "host": "dbhost-a", "instance": "a", "query_text": text}
    assert got == {
        "sqlserver_query_count": (json.dumps(named, separators=(",", ":")), 1.0),
        "sqlserver_query": ('{"env":"own","instance":"b"}', None),
    }


def test_pending_queue_and_pending_with_customer(spark, sf001):
    prop = read_table(spark, sf001, "credit_proposals")
    cust = read_table(spark, sf001, "customers")
    q = C.pending_queue(prop, 3).collect()
    pend = sorted(
        (r for r in prop.filter("status = 'PENDING'").collect()),
        key=lambda r: (r["created_at"] is None, r["created_at"] or dt.datetime.max, r["proposal_id"]),
    )[:3]
    assert [r["proposal_id"] for r in q] == [r["proposal_id"] for r in pend]
    ids = prop.select("proposal_id").limit(50)
    got = C.pending_with_customer(prop, cust, ids)
    want = prop.join(ids, "proposal_id", "left_semi").filter("status = 'PENDING'").join(cust.select("customer_id"), "customer_id", "left_semi")
    assert got.count() == want.count()


def test_assign_ids_matches_row_number_with_a_hot_timestamp(spark):
    from lendwatch.sources.keys import assign_ids

    hot = dt.datetime(2027, 1, 1)
    rows = [(i, hot) for i in range(0, 3000)]  # a third-plus of rows share one time
    rows += [(3000 + i, hot + dt.timedelta(seconds=i % 97)) for i in range(4000)]
    rows += [(8000 + i, None) for i in range(50)]  # NULL times number last
    new = spark.createDataFrame(rows, "source_id long, created_at timestamp_ntz").repartition(13)
    existing = spark.createDataFrame([(41,), (7,)], "proposal_id long")
    got = {r.source_id: r.proposal_id for r in assign_ids(new, existing, "proposal_id", "created_at", ["source_id"]).collect()}
    new.createOrReplaceTempView("assign_new")
    want = {
        r.source_id: r.proposal_id
        for r in spark.sql(
            "SELECT source_id, 41 + row_number() OVER (ORDER BY created_at ASC NULLS LAST, source_id) AS proposal_id"
            " FROM assign_new"
        ).collect()
    }
    assert got == want


def test_assign_ids_on_an_empty_table_and_no_existing_ids(spark):
    from lendwatch.sources.keys import assign_ids

    new = spark.createDataFrame([(5, None), (3, None)], "source_id long, created_at timestamp_ntz")
    got = sorted((r.source_id, r.proposal_id) for r in assign_ids(new, None, "proposal_id", "created_at", ["source_id"]).collect())
    assert got == [(3, 1), (5, 2)]
    empty = new.limit(0)
    assert assign_ids(empty, None, "proposal_id", "created_at", ["source_id"]).count() == 0


def test_assign_ids_offsets_across_many_sorted_partitions(spark):
    from lendwatch.sources.keys import assign_ids

    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        hot = dt.datetime(2027, 1, 1)
        rows = [(i, hot if i % 3 else hot + dt.timedelta(days=i % 5)) for i in range(2000)]
        new = spark.createDataFrame(rows, "source_id long, created_at timestamp_ntz").repartition(11)
        out = assign_ids(new, None, "proposal_id", "created_at", ["source_id"])
        got = {r.source_id: r.proposal_id for r in out.collect()}
        want = {
            sid: pos + 1
            for pos, (sid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))
        }
        assert got == want
    finally:
        spark.conf.set(key, before)

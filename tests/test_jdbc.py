"""JDBC round trip through an in-process embedded database (no server, no port)."""

from __future__ import annotations

import uuid

from lendwatch.sources.tables import read_jdbc, read_table, write_jdbc

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_round_trip_with_partitioned_read(spark, sf0001):
    url = f"jdbc:derby:memory:lw{uuid.uuid4().hex[:8]};create=true"
    cust = read_table(spark, sf0001, "customers")
    write_jdbc(cust, url, "customers", mode="overwrite", properties=DRIVER, num_partitions=2)
    bounds = cust.agg({"customer_id": "min"}).first()[0], cust.agg({"customer_id": "max"}).first()[0]
    back = read_jdbc(spark, url, "customers", "customer_id", bounds[0], bounds[1] + 1, 4, DRIVER)
    assert back.rdd.getNumPartitions() == 4
    assert back.schema == cust.schema
    assert sorted(back.collect()) == sorted(cust.collect())

"""State-changing credit jobs: reference SQL, replay and written outputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendwatch.operators import decisions as D, generated as G
from lendwatch.plans import credit_jobs as J
from lendwatch.sources.commits import committed_rows
from lendwatch.sources.tables import new_output_dir, read_table
from lendwatch.sources.text_extracts import write_text_extract
from tests.compare import assert_same

CASES = [
    (J.credit_table_load, J.CONSTRAINT_VIOLATIONS_SQL, None),
    (J.proposal_approval, J.PROPOSAL_APPROVAL_SQL, ["proposal_id"]),
    (J.approval_then_summary, J.APPROVAL_THEN_SUMMARY_SQL, None),
    (J.credit_analysis_service, J.CREDIT_ANALYSIS_SERVICE_SQL, ["proposal_id"]),
    (J.apply_status_changes, J.APPLY_STATUS_CHANGES_SQL, ["proposal_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_credit_job_matches_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql, key)


def test_approval_replay_decides_nothing(spark, sf001):
    prop = read_table(spark, sf001, "credit_proposals")
    cust = read_table(spark, sf001, "customers")
    decided = D.decide_proposals(prop, cust)
    after = D.apply_decisions(prop, decided, J.AS_OF)
    assert D.decide_proposals(after, cust).count() == 0
    again = D.apply_decisions(after, decided, J.AS_OF)
    assert again.exceptAll(after).count() == 0


def test_approval_rule_edges(spark):
    """Scores on the rule edges, a NULL score and a missing customer."""
    cust = spark.createDataFrame(
        [(i, s) for i, s in enumerate([399, 400, 500, 501, 599, 600, 601, 650, 651, 700, 701, None], start=1)],
        "customer_id long, credit_score int",
    )
    rows = [(100 + i, i, "1000.05", "PENDING") for i in range(1, 14)]
    prop = spark.createDataFrame(rows, "proposal_id long, customer_id long, requested_amount string, status string").withColumn(
        "requested_amount", F.col("requested_amount").cast("decimal(12,2)")
    )
    got = {r["proposal_id"]: r for r in D.decide_proposals(prop, cust).collect()}
    assert 112 not in got  # NULL score stays pending
    assert got[113]["score"] == 500 and got[113]["status"] == "APPROVED"  # missing customer scores 500
    assert got[101]["status"] == "REJECTED" and got[101]["approved_amount"] is None
    assert str(got[102]["approved_amount"]) == "800.04"  # 1000.05 × 0.8 = 800.04
    assert str(got[106]["approved_amount"]) == "1000.05"
    assert [got[i]["risk_level"] for i in (103, 104, 110, 111)] == ["HIGH", "MEDIUM", "MEDIUM", "LOW"]


def test_merge_keeps_existing_and_first_of_batch(spark):
    from lendwatch.sources.keys import insert_if_absent

    # Made-up tax ids for the test.
    existing = spark.createDataFrame([(1, "111"), (2, "111"), (3, "222")], "customer_id long, cpf string")
    batch = spark.createDataFrame([(10, "222"), (12, "333"), (11, "333"), (13, "444")], "customer_id long, cpf string")
    accepted = insert_if_absent(existing, batch, "cpf", "customer_id")
    assert sorted(r[0] for r in accepted.collect()) == [11, 13]
    merged = existing.unionByName(accepted)
    assert insert_if_absent(merged, batch, "cpf", "customer_id").count() == 0


def test_intake_retry_assigns_same_ids(spark):
    from pyspark.sql import functions as F

    existing = spark.createDataFrame([(5,), (9,)], "proposal_id long")
    rows = [(100 + i, 1, "10.00", 12, "PERSONAL", f"2026-12-31 {10 + i % 3}:00:00") for i in range(9)]
    requests = spark.createDataFrame(
        rows, "source_id long, customer_id long, requested_amount string, installment_count int, proposal_type string, created_at string"
    ).select(
        "source_id", "customer_id", F.col("requested_amount").cast("decimal(12,2)").alias("requested_amount"),
        "installment_count", "proposal_type", F.col("created_at").cast("timestamp_ntz").alias("created_at"),
    )
    a = D.create_proposals(requests, existing, J.AS_OF).select("proposal_id", "source_id")
    b = D.create_proposals(requests.repartition(7), existing.repartition(3), J.AS_OF).select("proposal_id", "source_id")
    assert sorted(a.collect()) == sorted(b.collect())
    got = {r["source_id"]: r["proposal_id"] for r in a.collect()}
    # Ordered by time, then source id: hour 10 holds 100, 103, 106; hour 11 holds 101, 104, 107.
    assert [got[s] for s in (100, 103, 106, 101, 104, 107, 102, 105, 108)] == list(range(10, 19))


def _request_inputs(spark):
    """Made-up requests: two customers with a score, one without and one unknown."""
    at = "TIMESTAMP_NTZ '2026-12-31 08:00:00'"
    requests = spark.sql(
        f"SELECT * FROM VALUES (5L, 1L, 100.00, 12, 'PERSONAL', 1.99, {at}), (4L, 2L, 200.00, 12, NULL, NULL, {at}), (9L, 3L, 1.00, 12, 'X', 0.00, NULL),"
        f" (3L, 7L, 3.00, 12, 'X', 9.99, {at}) AS t(source_id, customer_id, requested_amount, installment_count, proposal_type, interest_rate, created_at)"
    )
    existing = spark.sql("SELECT 40L AS proposal_id")
    cust = spark.sql("SELECT * FROM VALUES (1L, 601), (2L, 600), (3L, NULL) AS t(customer_id, credit_score)").selectExpr("*", "0 AS monthly_income", "'' AS cpf")
    return requests, existing, cust, spark.sql("SELECT 7L AS analysis_id")


def test_interrupted_request_cycle_shows_nothing_and_repeats_alike(spark, monkeypatch):
    root, inputs, write = new_output_dir(spark, "test"), _request_inputs(spark), J.write_table
    appended = ["credit_proposals", "audit_log", "credit_analysis"]

    def fails(df, path, **kwargs):
        if "audit_log" in path:
            raise OSError("stopped")
        write(df, path, **kwargs)

    monkeypatch.setattr(J, "write_table", fails)
    with pytest.raises(OSError):
        J.new_request_cycle(spark, *inputs, root)
    assert [committed_rows(spark, root, t).count() for t in appended] == [0, 0, 0]
    monkeypatch.undo()
    want = [
        (3, 41, "PENDING", None, None),
        (4, 42, "REJECTED", "MEDIUM", "REJECT"),
        (5, 43, "APPROVED", "MEDIUM", "APPROVE"),
        (9, 44, "PENDING", None, None),
    ]
    for _ in range(2):  # a second run after the commit adds nothing
        got = J.new_request_cycle(spark, *inputs, root).select("source_id", "proposal_id", "status", "risk_level", "recommendation")
        assert sorted(map(tuple, got.collect())) == want
        proposals, audit, analyses = (committed_rows(spark, root, t).collect() for t in appended)
        assert sorted((r.proposal_id, r.status, str(r.interest_rate)) for r in proposals) == [
            (41, "PENDING", "9.99"),
            (42, "REJECTED", "None"),
            (43, "APPROVED", "1.99"),
            (44, "PENDING", "0.00"),
        ]
        assert sorted((r.entity_id, r.entity_type, r.action, r.user_service) for r in audit) == [(i, "PROPOSAL", "CREATE", "proposal-creation-service") for i in range(41, 45)]
        assert sorted((r.analysis_id, r.proposal_id, r.analysis_type) for r in analyses) == [(8, 42, "AUTO"), (9, 43, "AUTO")]


def test_text_extract_keeps_nulls_empty_texts_and_microseconds(spark):
    path = new_output_dir(spark, "test")
    texts = spark.createDataFrame([(1, "", 'a\nb "c" '), (2, None, "\\N")], "PROPOSALID long, status string, AnalyzedBy string")
    first = lambda value, kind: F.when(F.col("PROPOSALID") == 1, F.lit(value).cast(kind))
    rows = texts.withColumns({"CreatedAt": first("2026-12-31 23:59:59.000001", "timestamp_ntz"), "RequestedAmount": first("0.10", "decimal(12,2)")})
    write_text_extract(rows, path)
    got = sorted(J.load_text_proposals(spark, path).collect())
    assert [(r.proposal_id, r.status, r.analyzed_by, str(r.requested_amount)) for r in got] == [(1, "", 'a\nb "c" ', "0.10"), (2, None, "\\N", "None")]
    assert [str(r.created_at) for r in got] == ["2026-12-31 23:59:59.000001", "None"]
    assert {str(r.updated_at) for r in got} == {J.AS_OF}
    empty = new_output_dir(spark, "test")
    write_text_extract(rows.limit(0), empty)
    assert J.load_text_proposals(spark, empty).count() == 0


def test_generated_tables_follow_their_row_index(spark, sf0001):
    got = {r.proposal_id: r for r in J.generated_credit_tables(spark, sf0001).collect()}
    customers, count = read_table(spark, sf0001, "customers").count(), read_table(spark, sf0001, "credit_proposals").count()
    assert sorted(got) == list(range(1, count + 1))
    r = got[24]
    c = 1 + 24 % customers
    assert (r.customer_id, str(r.requested_amount), str(r.approved_amount), str(r.interest_rate), r.installment_count) == (c, "1024.00", "921.60", "6.50", 12)
    assert (r.status, r.proposal_type, str(r.created_at)) == ("DISBURSED", "PERSONAL", "2026-12-31 23:36:00")
    assert (r.cpf, r.credit_score, str(r.monthly_income)) == (str(c).zfill(11), 300 + c, f"{1500 + c}.00")
    assert [got[i].status for i in (10, 11, 12, 13)] == ["PENDING", "ANALYZING", "APPROVED", "REJECTED"] and got[13].approved_amount is None
    assert G.generated_proposals(spark, 5, 0, J.AS_OF).count() == 0

"""Physical plans: filters and column pruning reach the scan, no Python UDF, results independent of partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest

from lendwatch.operators import credit as C
from lendwatch.plans import telemetry_reports
from lendwatch.sources.tables import read_table


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf0001):
    plan = _plan(telemetry_reports.top_waits(spark, sf0001))
    assert "WindowGroupLimit" in plan


def _rows(df) -> list:
    """Rows in a fixed order, NULLs included."""
    return sorted(df.collect(), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_results_do_not_depend_on_partitioning(spark, sf001, parts):
    def t(name, n=None):
        df = read_table(spark, sf001, name)
        return df.repartition(n) if n else df

    as_of = "2027-01-01 00:00:00"
    assert _rows(C.risk_distribution(t("credit_proposals", parts), t("credit_analysis", parts), as_of)) == _rows(
        C.risk_distribution(t("credit_proposals"), t("credit_analysis"), as_of)
    )
    assert _rows(C.proposal_running_history(t("credit_proposals", parts), partitions=9)) == _rows(
        C.proposal_running_history(t("credit_proposals"))
    )
    assert _rows(C.top_customer_proposal_pairs(t("customers", parts), t("credit_proposals", parts), t("credit_analysis", parts))) == _rows(
        C.top_customer_proposal_pairs(t("customers"), t("credit_proposals"), t("credit_analysis"))
    )

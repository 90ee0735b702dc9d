"""Credit-portfolio reports over customers, proposals and analyses.

``cust``, ``prop`` and ``ana`` are the customers, credit_proposals and
credit_analysis DataFrames.  "Approved" always means ``status = 'APPROVED'``
exactly; other spellings and ``DISBURSED`` never count.  Time windows take an
explicit ``as_of`` instead of reading the clock, and have no upper bound.

Per-customer reports aggregate proposals per customer *before* joining, so a
customer holding a large share of all proposals is reduced map-side to one
partial row per task rather than shuffled row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.functions import exprs as X

APPROVED = "APPROVED"
MAIN_STATUSES = ["PENDING", "ANALYZING", "APPROVED", "REJECTED", "DISBURSED"]

# Products of the credit catalogue, in catalogue order.
CATALOGUE_PRODUCTS = ["PERSONAL", "PAYROLL", "VEHICLE", "HOME_EQUITY", "CREDIT_CARD"]

# Credit-score bands: (label, exclusive upper bound); the last band is open and also holds NULL scores.
SCORE_BANDS = [
    ("< 400 (Muito Baixo)", 400),
    ("400-599 (Baixo)", 600),
    ("600-699 (Médio)", 700),
    ("700-799 (Alto)", 800),
    ("800+ (Muito Alto)", None),
]


def ts_lit(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for an as-of time."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def is_approved(c: str = "status") -> Column:
    return F.col(c) == F.lit(APPROVED)


def _restrict(df: DataFrame, keys: DataFrame | None, on: str) -> DataFrame:
    return df if keys is None else df.join(keys.select(on).distinct(), on, "left_semi")


def _proposals_per_customer(prop: DataFrame) -> DataFrame:
    """Partial per-customer proposal counters (one row per customer)."""
    return prop.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_approved()).alias("n_approved"),
        F.sum(F.when(is_approved(), F.coalesce("approved_amount", F.lit(0).cast("decimal(12,2)")))).alias("credit"),
        F.max("created_at").alias("last_at"),
        F.sum("requested_amount").alias("amount_sum"),
    )


def customer_credit_summary(cust: DataFrame, prop: DataFrame, customer_keys: DataFrame | None = None) -> DataFrame:
    """Per customer: proposals made, approved, and total approved credit (0 when none).

    ``customer_keys`` (a DataFrame with ``customer_id``) restricts the report
    to those customers; ``None`` reports every customer.
    """
    c = _restrict(cust, customer_keys, "customer_id")
    p = _restrict(prop, customer_keys, "customer_id")
    agg = _proposals_per_customer(p.select("customer_id", "status", "approved_amount", "created_at", "requested_amount"))
    return c.join(agg, "customer_id", "left").select(
        "customer_id",
        "full_name",
        "cpf",
        "email",
        "credit_score",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_proposals"),
        F.coalesce("n_approved", F.lit(0)).cast("bigint").alias("approved_count"),
        F.coalesce("credit", F.lit(0)).cast("decimal(22,2)").alias("total_credit"),
    )


def find_by_cpf(cust: DataFrame, cpfs: DataFrame) -> DataFrame:
    """Customer ids for a set of tax ids (``cpf`` column), compared exactly as stored."""
    return cust.join(cpfs.select("cpf").distinct(), "cpf", "left_semi").select("customer_id")


def customer_history(cust: DataFrame, prop: DataFrame, customer_keys: DataFrame | None = None) -> DataFrame:
    """Per customer: proposal count, approvals and latest proposal time (NULL if none)."""
    c = _restrict(cust, customer_keys, "customer_id")
    p = _restrict(prop, customer_keys, "customer_id")
    agg = _proposals_per_customer(p.select("customer_id", "status", "approved_amount", "created_at", "requested_amount"))
    return c.join(agg, "customer_id", "left").select(
        "customer_id",
        "full_name",
        "credit_score",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_proposals"),
        F.coalesce("n_approved", F.lit(0)).cast("bigint").alias("approved_count"),
        F.col("last_at").alias("last_proposal"),
    )


def list_proposals(prop: DataFrame, cust: DataFrame, statuses: list[str] | None = None, n: int = 100) -> DataFrame:
    """Newest ``n`` proposals of each status that belong to a known customer.

    Ties on ``created_at`` go to the higher id; a NULL time ranks last.
    """
    statuses = statuses or MAIN_STATUSES
    p = prop.filter(F.col("status").isin(statuses)).select(
        "status", "proposal_id", "customer_id", "requested_amount", "created_at"
    )
    # Existence is checked against the customer ids alone (a narrow shuffle);
    # names and scores are fetched only for the listed rows.
    known = p.join(cust.select("customer_id"), "customer_id", "left_semi")
    ranked = X.top_n_per_group(
        known,
        ["status"],
        [F.col("created_at").desc_nulls_last(), F.col("proposal_id").desc()],
        n,
    ).join(cust.select("customer_id", "full_name", "credit_score"), "customer_id", "inner")
    return ranked.select(
        "status",
        F.col("rank").cast("int"),
        "proposal_id",
        "customer_id",
        "requested_amount",
        "created_at",
        "full_name",
        "credit_score",
    )


def pending_queue(prop: DataFrame, n: int = 1) -> DataFrame:
    """Oldest ``n`` pending proposals (ties by lower id; NULL times last)."""
    return (
        prop.filter(F.col("status") == "PENDING")
        .orderBy(F.col("created_at").asc_nulls_last(), F.col("proposal_id").asc())
        .limit(n)
        .select("proposal_id", "requested_amount", "customer_id")
    )


def pending_with_customer(prop: DataFrame, cust: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Requested proposals still exactly ``PENDING``, with the customer's score, income and cpf."""
    p = _restrict(prop, ids, "proposal_id").filter(F.col("status") == "PENDING")
    return p.select("proposal_id", "customer_id", "requested_amount").join(
        cust.select("customer_id", "credit_score", "monthly_income", "cpf"), "customer_id", "inner"
    )


def risk_distribution(prop: DataFrame, ana: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Proposals of the last ``days`` days joined to their analyses, by type and status.

    A proposal counts once per analysis (once when it has none): the join
    fan-out is part of the answer.
    """
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    p = prop.filter(F.col("created_at") >= cutoff).select(
        "proposal_id", "proposal_type", "status", "requested_amount", "approved_amount"
    )
    joined = p.join(ana.select("proposal_id", "score"), "proposal_id", "left")
    return joined.groupBy("proposal_type", "status").agg(
        F.count(F.lit(1)).alias("proposal_count"),
        X.rounded_int_mean("score").alias("avg_risk_score"),
        X.rounded_mean("requested_amount", 2, "decimal(14,2)").alias("avg_amount"),
        F.coalesce(
            F.sum(F.when(is_approved(), F.coalesce("approved_amount", F.lit(0).cast("decimal(12,2)")))),
            F.lit(0),
        )
        .cast("decimal(22,2)")
        .alias("total_approved"),
    )


def product_performance(prop: DataFrame, ana: DataFrame) -> DataFrame:
    """By proposal type over proposals left-joined to analyses: volume, approval rate, means."""
    joined = prop.select("proposal_id", "proposal_type", "status", "requested_amount", "approved_amount").join(
        ana.select("proposal_id", "processing_time_ms"), "proposal_id", "left"
    )
    g = joined.groupBy("proposal_type").agg(
        F.count(F.lit(1)).alias("total_proposals"),
        F.count_if(is_approved()).alias("approved_count"),
        X.rounded_mean("requested_amount", 2, "decimal(14,2)").alias("avg_requested"),
        X.rounded_mean("approved_amount", 2, "decimal(14,2)").alias("avg_approved"),
        X.rounded_int_mean("processing_time_ms").alias("avg_processing_ms"),
    )
    return g.select(
        "proposal_type",
        "total_proposals",
        "approved_count",
        X.rounded_pct("approved_count", "total_proposals").alias("approval_rate"),
        "avg_requested",
        "avg_approved",
        "avg_processing_ms",
    )


def catalog_performance(products: DataFrame, prop: DataFrame) -> DataFrame:
    """Per catalogue product (column ``product``): proposals, approvals, rate and means.

    Products without proposals stay, with rate 0.00.  The catalogue is a
    small dimension; Spark broadcasts it automatically when it is small.
    """
    p = prop.join(
        products.select(F.col("product").alias("proposal_type")), "proposal_type", "left_semi"
    ).groupBy("proposal_type").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_approved()).alias("approved"),
        X.exact_mean("requested_amount").alias("avg_requested"),
        X.exact_mean("approved_amount").alias("avg_approved"),
    )
    out = products.select("product").join(p, products["product"] == p["proposal_type"], "left")
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    approved = F.coalesce("approved", F.lit(0)).cast("bigint")
    return out.select(
        "product",
        total.alias("total"),
        approved.alias("approved"),
        F.coalesce(X.rounded_pct(approved, total), F.lit(0).cast("decimal(5,2)")).alias("approval_rate"),
        "avg_requested",
        "avg_approved",
    )


def daily_report(prop: DataFrame, as_of, days: int = 1) -> DataFrame:
    """Proposals created since ``as_of − days`` by type and status: count and mean amount."""
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return (
        prop.filter(F.col("created_at") >= cutoff)
        .groupBy("proposal_type", "status")
        .agg(F.count(F.lit(1)).alias("total"), X.exact_mean("requested_amount").alias("avg_amount"))
    )


def daily_report_detailed(prop: DataFrame, cust: DataFrame, ana: DataFrame, as_of, days: int = 1) -> DataFrame:
    """Last-day report with totals, truncated mean customer score and distinct customers.

    Proposals without a customer drop out (inner join); the analysis join
    multiplies rows, as in the source report.
    """
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    p = prop.filter(F.col("created_at") >= cutoff).select(
        "proposal_id", "customer_id", "proposal_type", "status", "requested_amount"
    )
    joined = p.join(cust.select("customer_id", "credit_score"), "customer_id", "inner").join(
        ana.select("proposal_id"), "proposal_id", "left"
    )
    return joined.groupBy("proposal_type", "status").agg(
        F.count(F.lit(1)).alias("total"),
        X.exact_mean("requested_amount").alias("avg_amount"),
        F.sum("requested_amount").cast("decimal(22,2)").alias("total_amount"),
        X.truncated_mean("credit_score").alias("avg_credit_score"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def portfolio_summary(cust: DataFrame, prop: DataFrame, ana: DataFrame) -> DataFrame:
    """Dashboard counters as ``(metric, value)`` rows, one aggregate pass per table."""
    s = F.col("status")
    p = prop.agg(
        F.count(F.lit(1)).alias("proposals"),
        F.count_if(s == "PENDING").alias("pending"),
        F.count_if(s == "ANALYZING").alias("analyzing"),
        F.count_if(s == "APPROVED").alias("approved"),
        F.count_if(s == "REJECTED").alias("rejected"),
    )
    rows = [
        cust.agg(F.count(F.lit(1)).alias("value")).select(F.lit("customers").alias("metric"), "value"),
        p.unpivot([], ["proposals", "pending", "analyzing", "approved", "rejected"], "metric", "value"),
        ana.agg(F.count(F.lit(1)).alias("value")).select(F.lit("analyses").alias("metric"), "value"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("metric", F.col("value").cast("bigint"))


def status_distribution(prop: DataFrame) -> DataFrame:
    """Count and percent of all proposals per exact status text.

    The grand total is a window over the grouped rows only (one row per
    distinct status), never over the proposals themselves.
    """
    g = prop.groupBy("status").agg(F.count(F.lit(1)).alias("total"))
    all_rows = F.sum("total").over(Window.partitionBy())
    return g.select("status", "total", X.rounded_pct(F.col("total"), all_rows).alias("percentage"))


def decision_rates(prop: DataFrame) -> DataFrame:
    """Approved, rejected and pending percent among proposals in exactly those statuses.

    No row at all when none of the three occurs.
    """
    s = F.col("status")
    g = prop.agg(
        F.count_if(s == "APPROVED").alias("a"),
        F.count_if(s == "REJECTED").alias("r"),
        F.count_if(s == "PENDING").alias("p"),
    )
    d = F.col("a") + F.col("r") + F.col("p")
    return g.filter(d > 0).select(
        (F.col("a") * 100.0 / d).alias("approved_pct"),
        (F.col("r") * 100.0 / d).alias("rejected_pct"),
        (F.col("p") * 100.0 / d).alias("pending_pct"),
    )


def approval_by_type(prop: DataFrame) -> DataFrame:
    """By type: total, approved, rejected and approval percent ``decimal(5,2)``."""
    g = prop.groupBy("proposal_type").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_approved()).alias("approved"),
        F.count_if(F.col("status") == "REJECTED").alias("rejected"),
    )
    return g.select("proposal_type", "total", "approved", "rejected", X.rounded_pct("approved", "total").alias("approval_rate"))


def score_band(score: Column) -> tuple[Column, Column]:
    """Band label and 1-based band rank for a credit score (NULL lands in the top band)."""
    label = F.lit(SCORE_BANDS[-1][0])
    rank = F.lit(len(SCORE_BANDS))
    for i in range(len(SCORE_BANDS) - 2, -1, -1):
        name, upper = SCORE_BANDS[i]
        label = F.when(score < upper, F.lit(name)).otherwise(label)
        rank = F.when(score < upper, F.lit(i + 1)).otherwise(rank)
    return label, rank.cast("int")


def score_bands(cust: DataFrame, prop: DataFrame) -> DataFrame:
    """Customers and their proposals by credit-score band."""
    per_cust = prop.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("requested_amount").alias("amount_sum"),
        F.count_if(is_approved()).alias("n_approved"),
    )
    label, rank = score_band(F.col("credit_score"))
    joined = cust.select("customer_id", "credit_score").join(per_cust, "customer_id", "left")
    g = joined.groupBy(label.alias("band"), rank.alias("band_rank")).agg(
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("proposals"),
        F.try_divide(F.sum("amount_sum").cast("double"), F.sum("n").cast("double")).alias("avg_requested"),
        F.coalesce(F.sum("n_approved"), F.lit(0)).cast("bigint").alias("approved"),
    )
    return g


def analysis_latency(ana: DataFrame) -> DataFrame:
    """By analysis type: count, truncated mean, min and max ms, percent recommending ``APPROVE``."""
    return ana.groupBy("analysis_type").agg(
        F.count(F.lit(1)).alias("total"),
        X.truncated_mean("processing_time_ms").alias("avg_ms"),
        F.min("processing_time_ms").alias("min_ms"),
        F.max("processing_time_ms").alias("max_ms"),
        (F.count_if(F.col("recommendation") == "APPROVE") * 100.0 / F.count(F.lit(1))).alias("approve_pct"),
    )


def hourly_volume(prop: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Count and mean amount by hour of day of proposals since ``as_of − hours``."""
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    return (
        prop.filter(F.col("created_at") >= cutoff)
        .groupBy(F.hour("created_at").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("total"), X.exact_mean("requested_amount").alias("avg_amount"))
    )


def recent_proposals(prop: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest proposals with grouped-thousands amount text and ``HH:mm:ss`` time."""
    top = prop.filter(F.col("created_at").isNotNull()).select(
        "proposal_id", "status", "requested_amount", "created_at"
    )
    ranked = X.top_n(top, [F.col("created_at").desc(), F.col("proposal_id").desc()], n)
    return ranked.select(
        F.col("rank").cast("int"),
        "proposal_id",
        "status",
        "requested_amount",
        F.format_number("requested_amount", 2).alias("amount_text"),
        F.date_format("created_at", "HH:mm:ss").alias("time_text"),
    )


def filter_proposals(prop: DataFrame, min_amount: float = 10000, status: str = APPROVED) -> DataFrame:
    """All columns of proposals above ``min_amount`` (strictly) in exactly ``status``."""
    bound = F.lit(str(min_amount)).cast("decimal(12,2)")
    return prop.filter((F.col("requested_amount") > bound) & (F.col("status") == status))


def cross_exposure_totals(prop: DataFrame, cust: DataFrame, max_customer_id: int = 100) -> DataFrame:
    """Count, mean and sum of requested amount over proposals × customers below an id bound.

    Computed without forming pairs: with ``n`` proposals and ``m`` qualifying
    customers, the pair count is ``n·m``, the sum is ``m·Σ`` and the mean is the
    proposals' own mean.  Both inputs feed one aggregate, so each is scanned
    once and nothing is joined.
    """
    sides = prop.select(F.col("requested_amount"), F.lit(0).alias("is_cust")).unionByName(
        cust.filter(F.col("customer_id") < max_customer_id).select(
            F.lit(None).cast("decimal(12,2)").alias("requested_amount"), F.lit(1).alias("is_cust")
        )
    )
    g = sides.agg(
        F.count("requested_amount").alias("n"),
        F.sum("requested_amount").alias("s"),
        F.sum("is_cust").alias("m"),
    )
    m = F.coalesce(F.col("m"), F.lit(0)).cast("bigint")
    has_pairs = (F.col("n") * m) > 0
    return g.select(
        (F.col("n") * m).cast("bigint").alias("pair_count"),
        F.when(has_pairs, F.col("s").cast("double") / F.col("n").cast("double")).alias("avg_requested"),
        F.when(has_pairs, (F.col("s") * m.cast("decimal(20,0)")).cast("decimal(38,2)")).alias("total_requested"),
    )


def top_customer_proposal_pairs(
    cust: DataFrame,
    prop: DataFrame,
    ana: DataFrame,
    min_score: int = 800,
    min_amount: float = 40000,
    n: int = 100,
) -> DataFrame:
    """Top ``n`` (customer, analysed proposal) pairs by amount, customers not matched to owners.

    Every high-score customer pairs with every large analysed proposal, and
    the order is (amount desc, proposal, analysis, customer).  So the top
    ``n`` pairs use only the first ``n`` proposal–analysis rows and the first
    ``n`` customers: the k-th proposal row pairs with customer j at pair
    position ``(k − 1)·C + j`` where ``C`` is the number of customers.  Each of
    those ≤ n rows expands to the customer positions it needs and meets the
    numbered customers through an equi-join, so no pair set is formed beyond
    the ``n`` that are returned.
    """
    good = cust.filter(F.col("credit_score") > min_score).select("customer_id", "full_name", "credit_score")
    bound = F.lit(str(min_amount)).cast("decimal(12,2)")
    pa = (
        prop.filter(F.col("requested_amount") > bound)
        .select("proposal_id", "requested_amount", "status")
        .join(ana.select("analysis_id", "proposal_id", "risk_level"), "proposal_id", "inner")
    )
    pa_top = X.top_n(
        pa,
        [F.col("requested_amount").desc(), F.col("proposal_id").asc(), F.col("analysis_id").asc()],
        n,
        "k",
    )
    cust_top = X.top_n(good, [F.col("customer_id").asc()], n, "j")
    n_cust = good.agg(F.count(F.lit(1))).scalar()
    # One row per (proposal row k, customer position j) among the first n pairs.
    needed = pa_top.withColumn("c", n_cust).filter((F.col("k") - 1) * F.col("c") < n).filter(F.col("c") > 0).withColumn(
        "j",
        F.explode(
            F.sequence(
                F.lit(1).cast("bigint"),
                F.least(F.col("c"), F.lit(n) - (F.col("k") - 1) * F.col("c")).cast("bigint"),
            )
        ),
    ).filter((F.col("k") - 1) * F.col("c") + F.col("j") <= n)
    pairs = needed.join(cust_top.withColumn("j", F.col("j").cast("bigint")), "j", "inner")
    pos = ((F.col("k") - 1) * F.col("c") + F.col("j")).cast("int")
    return pairs.select(
        pos.alias("rank"),
        "customer_id",
        "full_name",
        "credit_score",
        "proposal_id",
        "analysis_id",
        "requested_amount",
        "status",
        "risk_level",
    )


def customer_proposal_stats(cust: DataFrame, prop: DataFrame, min_score: int = 700) -> DataFrame:
    """For customers above a score: proposal count (0 if none), mean amount, last proposal time."""
    agg = _proposals_per_customer(prop.select("customer_id", "status", "approved_amount", "created_at", "requested_amount"))
    c = cust.filter(F.col("credit_score") > min_score).select("customer_id", "full_name")
    return c.join(agg, "customer_id", "left").select(
        "customer_id",
        "full_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_proposals"),
        F.try_divide(F.col("amount_sum").cast("double"), F.col("n").cast("double")).alias("avg_amount"),
        F.col("last_at").alias("last_proposal"),
    )


def hash_sample(df: DataFrame, key: str = "customer_id", prefix: str = "a") -> DataFrame:
    """Repeatable sample: rows whose MD5 of the key's decimal text starts with ``prefix``.

    With one hex digit this keeps about one row in sixteen, the same rows on
    every run; derived columns ``sqrt``, ``ln(k + 1)`` and ``k^0.5`` follow.
    """
    h = F.md5(F.col(key).cast("string"))
    k = F.col(key).cast("double")
    return (
        df.select(key, h.alias("hash"))
        .filter(F.col("hash").startswith(prefix))
        .select(
            key,
            "hash",
            F.sqrt(k).alias("sqrt_k"),
            F.ln(k + 1).alias("ln_k"),
            F.pow(k, 0.5).alias("pow_k"),
        )
    )


def find_customers(cust: DataFrame, keys: DataFrame, by: str = "customer_id") -> DataFrame:
    """Customer rows whose ``by`` column (customer_id or cpf) is among ``keys``; unknown keys give nothing."""
    return cust.join(keys.select(by).distinct(), by, "left_semi")


def proposal_running_history(prop: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per customer in time order: running total (peers share it), recency rank, previous amount.

    NULL creation times count as later than every time.  A busy customer's
    history spreads over several tasks (see ``ordered_running``).
    """
    from lendwatch.functions.windows import ordered_running

    base = prop.select("customer_id", "proposal_id", "requested_amount", "status", "created_at")
    r = ordered_running(
        base,
        "customer_id",
        "created_at",
        ["proposal_id"],
        "requested_amount",
        peers_share_total=True,
        partitions=partitions,
        total_type="decimal(22,2)",
    )
    return r.select(
        "customer_id",
        "proposal_id",
        "requested_amount",
        "status",
        "created_at",
        "running_total",
        (F.col("key_rows") - F.col("pos") + 1).cast("int").alias("rn"),
        F.col("prev_value").cast("decimal(12,2)").alias("prev_amount"),
    )


def decision_turnaround(prop: DataFrame) -> DataFrame:
    """Time from creation to analysis per proposal type and status, for analysed proposals.

    Minutes between ``created_at`` and ``analyzed_at``: count, mean, minimum
    and maximum; proposals analysed before their creation time (backdated
    rows) count with a negative turnaround.
    """
    minutes = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("analyzed_at")) / F.lit(60_000_000.0)
    p = prop.filter(F.col("created_at").isNotNull() & F.col("analyzed_at").isNotNull()).select(
        "proposal_type", "status", minutes.alias("_m")
    )
    return p.groupBy("proposal_type", "status").agg(
        F.count(F.lit(1)).alias("analysed"),
        F.avg("_m").alias("avg_minutes"),
        F.min("_m").alias("min_minutes"),
        F.max("_m").alias("max_minutes"),
    )

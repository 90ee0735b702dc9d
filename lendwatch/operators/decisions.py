"""Decision rules and set-based writes over the credit tables.

Each operator takes table states and returns new rows or a new table state;
the caller persists them (``sources.tables.write_table``).  Decisions touch
only rows that are still exactly ``PENDING``, so replaying a batch on its own
output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwatch.operators.credit import ts_lit
from lendwatch.sources import schemas
from lendwatch.sources.keys import assign_ids

PENDING = "PENDING"

# Approval rule of the approval service: below ``reject_below`` reject, below
# ``full_from`` approve 80 % of the request, otherwise approve in full.
REJECT_BELOW = 400
FULL_FROM = 600
PARTIAL_SHARE = "0.8"
MISSING_CUSTOMER_SCORE = 500


def _cols(schema) -> list[str]:
    return [f.name for f in schema.fields]


def conformed(df: DataFrame, schema) -> DataFrame:
    """``df`` with exactly the declared columns of ``schema``, in order and type (missing ones NULL)."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def approval_risk(score: Column) -> Column:
    """Risk level written by the approval service: LOW above 700, MEDIUM above 500, else HIGH."""
    return F.when(score > 700, "LOW").when(score > 500, "MEDIUM").otherwise("HIGH")


def decide_proposals(
    prop: DataFrame,
    cust: DataFrame,
    reject_below: int = REJECT_BELOW,
    full_from: int = FULL_FROM,
) -> DataFrame:
    """Decide every exactly-``PENDING`` proposal from its customer's credit score.

    A missing customer scores 500; a customer with a NULL score leaves the
    proposal pending (no row).  Returns ``proposal_id, customer_id, score,
    status, approved_amount, risk_level, recommendation``.
    """
    p = prop.filter(F.col("status") == PENDING).select("proposal_id", "customer_id", "requested_amount")
    c = cust.select("customer_id", F.col("credit_score"), F.lit(True).alias("_known"))
    j = p.join(c, "customer_id", "left")
    score = F.when(F.col("_known").isNull(), F.lit(MISSING_CUSTOMER_SCORE)).otherwise(F.col("credit_score"))
    j = j.withColumn("score", score.cast("int")).filter(F.col("score").isNotNull())
    status = F.when(F.col("score") < reject_below, F.lit("REJECTED")).otherwise(F.lit("APPROVED"))
    amount = (
        F.when(F.col("score") < reject_below, F.lit(None).cast("decimal(12,2)"))
        .when(F.col("score") < full_from, F.round(F.col("requested_amount") * F.lit(PARTIAL_SHARE).cast("decimal(2,1)"), 2))
        .otherwise(F.col("requested_amount"))
        .cast("decimal(12,2)")
    )
    return j.select(
        "proposal_id",
        "customer_id",
        "score",
        status.alias("status"),
        amount.alias("approved_amount"),
        approval_risk(F.col("score")).alias("risk_level"),
        status.alias("recommendation"),
    )


def apply_decisions(prop: DataFrame, decisions: DataFrame, as_of, service: str = "approval-service") -> DataFrame:
    """New proposals state: decided rows get status, approved amount and analysis stamps.

    Only rows still exactly ``PENDING`` change, so applying the same
    decisions again is harmless.
    """
    d = decisions.select(
        "proposal_id",
        F.col("status").alias("_new_status"),
        F.col("approved_amount").alias("_new_amount"),
        F.lit(True).alias("_decided"),
    )
    j = prop.join(d, "proposal_id", "left")
    hit = F.col("_decided").isNotNull() & (F.col("status") == PENDING)
    now = ts_lit(as_of)
    out = j.select(
        *[
            {
                "status": F.when(hit, F.col("_new_status")).otherwise(F.col("status")).alias("status"),
                "approved_amount": F.when(hit, F.col("_new_amount")).otherwise(F.col("approved_amount")).alias("approved_amount"),
                "analyzed_at": F.when(hit, now).otherwise(F.col("analyzed_at")).alias("analyzed_at"),
                "updated_at": F.when(hit, now).otherwise(F.col("updated_at")).alias("updated_at"),
                "analyzed_by": F.when(hit, F.lit(service)).otherwise(F.col("analyzed_by")).alias("analyzed_by"),
            }.get(c, F.col(c))
            for c in _cols(schemas.CREDIT_PROPOSALS)
        ]
    )
    return conformed(out, schemas.CREDIT_PROPOSALS)


def record_analyses(
    decisions: DataFrame,
    existing: DataFrame | None,
    as_of,
    analysis_type: str = "AUTO",
    processing_ms: Column | None = None,
) -> DataFrame:
    """One analysis row per decision with new consecutive ids above the existing ones.

    The recommendation is the decision's ``recommendation`` text as given.
    ``processing_ms`` is an input (the service measures it); NULL when absent.
    """
    rows = decisions.select(
        "proposal_id",
        F.lit(analysis_type).alias("analysis_type"),
        F.col("score").cast("int").alias("score"),
        "risk_level",
        "recommendation",
        F.lit(None).cast("string").alias("observations"),
        (processing_ms if processing_ms is not None else F.lit(None)).cast("int").alias("processing_time_ms"),
        ts_lit(as_of).alias("created_at"),
    )
    with_ids = assign_ids(rows, existing, "analysis_id", "created_at", ["proposal_id"])
    return conformed(with_ids, schemas.CREDIT_ANALYSIS)


def model_decisions(prop: DataFrame, cust: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """The analysis service's rule on a supplied score, for pending proposals with a customer.

    ``scores`` (``proposal_id``, ``score``) supplies the model score; without
    it the customer's credit score is used.  A NULL score gives no row.
    Risk is LOW above 650, MEDIUM above 500, else HIGH; APPROVE above 600,
    else REJECT, which sets the status APPROVED or REJECTED.
    """
    p = prop.filter(F.col("status") == PENDING).select("proposal_id", "customer_id", "requested_amount")
    j = p.join(cust.select("customer_id", "credit_score", "monthly_income", "cpf"), "customer_id", "inner")
    if scores is not None:
        j = j.join(scores.select("proposal_id", F.col("score").alias("_score")), "proposal_id", "inner")
    else:
        j = j.withColumn("_score", F.col("credit_score"))
    j = j.filter(F.col("_score").isNotNull())
    s = F.col("_score")
    rec = F.when(s > 600, F.lit("APPROVE")).otherwise(F.lit("REJECT"))
    return j.select(
        "proposal_id",
        "customer_id",
        "requested_amount",
        "credit_score",
        "monthly_income",
        "cpf",
        F.when(s > 650, "LOW").when(s > 500, "MEDIUM").otherwise("HIGH").alias("risk_level"),
        rec.alias("recommendation"),
        F.when(rec == "APPROVE", F.lit("APPROVED")).otherwise(F.lit("REJECTED")).alias("new_status"),
        s.cast("int").alias("score"),
    )


def apply_model_decisions(prop: DataFrame, decisions: DataFrame, as_of) -> DataFrame:
    """Set status and ``analyzed_at`` of the scored proposals; the approved amount is untouched."""
    d = decisions.select("proposal_id", F.col("new_status").alias("_new_status"), F.lit(True).alias("_hit"))
    j = prop.join(d, "proposal_id", "left")
    hit = F.col("_hit").isNotNull() & (F.col("status") == PENDING)
    now = ts_lit(as_of)
    out = j.withColumn("status", F.when(hit, F.col("_new_status")).otherwise(F.col("status"))).withColumn(
        "analyzed_at", F.when(hit, now).otherwise(F.col("analyzed_at"))
    )
    return conformed(out, schemas.CREDIT_PROPOSALS)


def status_changes_from_analyses(ana: DataFrame) -> DataFrame:
    """Keyed status changes from analysis outcomes: APPROVE → APPROVED, REJECT → REJECTED.

    Each change carries an order ``seq`` = (created_at, analysis_id); NULL
    times order first.
    """
    rec = F.col("recommendation")
    return ana.filter(rec.isin("APPROVE", "REJECT")).select(
        "proposal_id",
        F.when(rec == "APPROVE", F.lit("APPROVED")).otherwise(F.lit("REJECTED")).alias("status"),
        F.struct("created_at", "analysis_id").alias("seq"),
    )


def set_status(prop: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply keyed status changes; the latest change per id wins, no other column changes.

    Returns the new proposals state with the status before it in ``old_status``.
    The latest change is picked with ``max_by``, a combinable aggregate, so a
    proposal with very many changes costs one partial row per task.
    """
    latest = changes.groupBy("proposal_id").agg(F.max_by("status", "seq").alias("_new_status"))
    j = prop.join(latest, "proposal_id", "left")
    state = j.withColumns({"old_status": F.col("status"), "status": F.coalesce("_new_status", "status")})
    return state.select(*_cols(schemas.CREDIT_PROPOSALS), "old_status")


def backfill_analyses(prop: DataFrame, as_of) -> DataFrame:
    """One derived analysis per ANALYZING, APPROVED, REJECTED or DISBURSED proposal.

    Type, score, risk, recommendation, processing time and age are bucketed
    from the proposal id ``p`` with ``r = p mod 400``.
    """
    p = F.col("proposal_id")
    r = F.pmod(p, F.lit(400))
    kind = F.pmod(p, F.lit(4))
    return prop.filter(F.col("status").isin("ANALYZING", "APPROVED", "REJECTED", "DISBURSED")).select(
        "proposal_id",
        F.when(kind == 0, "AUTO").when(kind == 1, "MANUAL").when(kind == 2, "FRAUD_CHECK").otherwise("BUREAU_CHECK").alias(
            "analysis_type"
        ),
        (F.lit(400) + r).cast("int").alias("score"),
        F.when(r < 100, "CRITICAL").when(r < 200, "HIGH").when(r < 300, "MEDIUM").otherwise("LOW").alias("risk_level"),
        F.when(r < 150, "REJECT").when(r < 200, "MANUAL_REVIEW").otherwise("APPROVE").alias("recommendation"),
        (F.lit(50) + F.pmod(p, F.lit(2000))).cast("int").alias("processing_time_ms"),
        F.timestamp_add("MINUTE", -F.pmod(p, F.lit(43200)), ts_lit(as_of)).alias("created_at"),
    )


def create_proposals(requests: DataFrame, existing: DataFrame, as_of) -> DataFrame:
    """New ``PENDING`` proposals from requests, with consecutive ids above the existing ones.

    Requests carry ``source_id`` (their own reference), ``customer_id``,
    ``requested_amount``, ``installment_count``, ``proposal_type`` and a
    ``created_at`` that orders them (ties by ``source_id``).  The interest rate
    is that of the request, or NULL if requests carry none.
    """
    numbered = assign_ids(requests, existing, "proposal_id", "created_at", ["source_id"])
    now = ts_lit(as_of)
    return numbered.select(
        "proposal_id",
        "source_id",
        "customer_id",
        "requested_amount",
        "installment_count",
        "proposal_type",
        (F.col("interest_rate") if "interest_rate" in requests.columns else F.lit(None)).cast("decimal(5,2)").alias("interest_rate"),
        F.lit(PENDING).alias("status"),
        now.alias("created_at"),
        now.alias("updated_at"),
    )


def audit_entries(created: DataFrame, existing_log: DataFrame | None, service: str, as_of) -> DataFrame:
    """One ``CREATE`` audit row per created proposal, with new consecutive log ids."""
    rows = created.select(
        F.lit("PROPOSAL").alias("entity_type"),
        F.col("proposal_id").alias("entity_id"),
        F.lit("CREATE").alias("action"),
        F.lit(service).alias("user_service"),
        F.lit(None).cast("string").alias("changes"),
        ts_lit(as_of).alias("created_at"),
    )
    with_ids = assign_ids(rows, existing_log, "log_id", "created_at", ["entity_id"])
    return conformed(with_ids, schemas.AUDIT_LOG)

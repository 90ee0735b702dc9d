"""Credit jobs that change table state: loading, intake, approval, scoring, status updates.

Each job reads the extracts from ``base``, writes its new table versions and
appended rows to a fresh folder under the session's shared folder
(``spark.checkpoint.dir``), and returns the rows it reports, read back from
what it wrote.  Written ids therefore never change on a retry of a later
stage.  New table versions go to new folders; inputs are never overwritten.

Layout of a run folder: ``<table>.parquet`` is a full new version of a table;
``<table>_appended.parquet`` holds rows to append to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.operators import credit, decisions as D, generated as G, lending as L
from lendwatch.operators.decisions import conformed
from lendwatch.sources import schemas
from lendwatch.sources.commits import write_once
from lendwatch.sources.conform import conform
from lendwatch.sources.constraints import check_constraints
from lendwatch.sources.keys import insert_if_absent
from lendwatch.sources.tables import new_output_dir, read_table, write_and_reload, write_table
from lendwatch.sources.text_extracts import read_text_extract

AS_OF = "2027-01-01 00:00:00"
CREDIT_TABLES = ["customers", "credit_proposals", "credit_analysis"]


# ---------------------------------------------------------------- credit_table_load
def _len_rules() -> str:
    from lendwatch.sources.constraints import MAX_LENGTH

    parts = []
    for t, cols in MAX_LENGTH.items():
        pk = {"customers": "customer_id", "credit_proposals": "proposal_id", "credit_analysis": "analysis_id"}[t]
        for c, n in cols.items():
            parts.append(f"SELECT '{t}', 'length', '{c}', CAST({pk} AS VARCHAR) FROM {t} WHERE length({c}) > {n}")
    return "\nUNION ALL ".join(parts)


CONSTRAINT_VIOLATIONS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'customers' AS table_name, 'not_null' AS rule, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE customer_id IS NULL
  UNION ALL SELECT 'customers', 'not_null', 'cpf', CAST(customer_id AS VARCHAR) FROM customers WHERE cpf IS NULL
  UNION ALL SELECT 'customers', 'not_null', 'full_name', CAST(customer_id AS VARCHAR) FROM customers WHERE full_name IS NULL
  UNION ALL SELECT 'credit_proposals', 'not_null', 'proposal_id', CAST(proposal_id AS VARCHAR) FROM credit_proposals WHERE proposal_id IS NULL
  UNION ALL SELECT 'credit_proposals', 'not_null', 'customer_id', CAST(proposal_id AS VARCHAR) FROM credit_proposals WHERE customer_id IS NULL
  UNION ALL SELECT 'credit_proposals', 'not_null', 'requested_amount', CAST(proposal_id AS VARCHAR) FROM credit_proposals WHERE requested_amount IS NULL
  UNION ALL SELECT 'credit_proposals', 'not_null', 'status', CAST(proposal_id AS VARCHAR) FROM credit_proposals WHERE status IS NULL
  UNION ALL SELECT 'credit_analysis', 'not_null', 'analysis_id', CAST(analysis_id AS VARCHAR) FROM credit_analysis WHERE analysis_id IS NULL
  UNION ALL SELECT 'credit_analysis', 'not_null', 'proposal_id', CAST(analysis_id AS VARCHAR) FROM credit_analysis WHERE proposal_id IS NULL
  UNION ALL SELECT 'customers', 'primary_key', 'customer_id', CAST(customer_id AS VARCHAR) FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'credit_proposals', 'primary_key', 'proposal_id', CAST(proposal_id AS VARCHAR) FROM credit_proposals WHERE proposal_id IS NOT NULL GROUP BY proposal_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'credit_analysis', 'primary_key', 'analysis_id', CAST(analysis_id AS VARCHAR) FROM credit_analysis WHERE analysis_id IS NOT NULL GROUP BY analysis_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'customers', 'unique', 'cpf', CAST(customer_id AS VARCHAR) FROM customers
            WHERE cpf IN (SELECT cpf FROM customers WHERE cpf IS NOT NULL GROUP BY cpf HAVING COUNT(*) > 1)
  UNION ALL SELECT 'credit_proposals', 'foreign_key', 'customer_id', CAST(proposal_id AS VARCHAR) FROM credit_proposals p
            WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = p.customer_id)
  UNION ALL SELECT 'credit_analysis', 'foreign_key', 'proposal_id', CAST(analysis_id AS VARCHAR) FROM credit_analysis a
            WHERE proposal_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM credit_proposals p WHERE p.proposal_id = a.proposal_id)
  UNION ALL {_len_rules()}
)
"""


def credit_table_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the three credit extracts with declared schemas, check constraints, report violations.

    Writes the conformed tables and the violations table to a new run folder.
    """
    out = new_output_dir(spark, "credit_table_load")
    tables = {}
    for name in CREDIT_TABLES:
        write_table(read_table(spark, base, name), f"{out}/{name}.parquet")
        tables[name] = spark.read.schema(schemas.TABLES[name]).parquet(f"{out}/{name}.parquet")
    return write_and_reload(check_constraints(tables), f"{out}/constraint_violations.parquet")


# ---------------------------------------------------------------- customer merge
def merge_new_customers(spark: SparkSession, existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert a batch of new customers, skipping any whose tax id already exists.

    Within the batch the lowest customer id per tax id wins; existing rows are
    never changed.  Writes the merged customer table to a new run folder and
    returns it.  Applying the same batch to the result adds nothing.
    """
    accepted = insert_if_absent(existing, batch, "cpf", "customer_id")
    out = new_output_dir(spark, "merge_new_customers")
    return write_and_reload(existing.unionByName(accepted), f"{out}/customers.parquet", schemas.CUSTOMERS)


# ---------------------------------------------------------------- proposal intake
def proposal_intake(spark: SparkSession, requests: DataFrame, existing: DataFrame) -> DataFrame:
    """Create PENDING proposals with consecutive new ids and one audit entry each.

    ``requests`` carries ``source_id``, ``customer_id``, ``requested_amount``,
    ``installment_count``, ``proposal_type`` and the ``created_at`` that orders
    them; ``existing`` is the current proposals table.  The created proposals
    and audit rows are written as appends to a new run folder; ids come from
    the data alone, so a retry assigns the same ids.
    """
    out = new_output_dir(spark, "proposal_intake")
    created = write_and_reload(D.create_proposals(requests, existing, AS_OF), f"{out}/credit_proposals_appended.parquet")
    audit = D.audit_entries(created, None, "proposal-service", AS_OF)
    write_table(audit, f"{out}/audit_log_appended.parquet")
    return created


# ---------------------------------------------------------------- request cycle
def new_request_cycle(
    spark: SparkSession, requests: DataFrame, existing: DataFrame, cust: DataFrame, ana: DataFrame, root: str | None = None
) -> DataFrame:
    """Create, log and analyse credit requests as one run, and set each proposal's status from its analysis.

    ``requests`` are as for ``proposal_intake``, with their ``interest_rate``.  The run appends the
    proposals, an audit row for each and an analysis for each one whose customer has a score; the others
    stay pending.  All three tables count from the moment the run is committed
    (``sources.commits.committed_rows``).  A run that failed under the same ``root`` can be repeated: new
    ids continue from ``existing`` and ``ana``, which it did not change, so they come out the same.
    Returns one row per request.
    """

    def write(out: str) -> None:
        created = write_and_reload(D.create_proposals(requests, existing, AS_OF), f"{out}/created.parquet")
        analysed = write_and_reload(D.model_decisions(created, cust), f"{out}/analysed.parquet")
        write_table(D.apply_model_decisions(conformed(created, schemas.CREDIT_PROPOSALS), analysed, AS_OF), f"{out}/credit_proposals_appended.parquet")
        write_table(D.audit_entries(created, None, "proposal-creation-service", AS_OF), f"{out}/audit_log_appended.parquet")
        write_table(D.record_analyses(analysed, ana, AS_OF), f"{out}/credit_analysis_appended.parquet")

    run = write_once(spark, root or new_output_dir(spark, "request_cycle"), write)
    created, analysed = (spark.read.parquet(f"{run}/{name}.parquet") for name in ("created", "analysed"))
    outcome = analysed.select("proposal_id", "new_status", "risk_level", "recommendation")
    return created.join(outcome, "proposal_id", "left").select(
        "source_id",
        "proposal_id",
        "customer_id",
        "requested_amount",
        "proposal_type",
        "interest_rate",
        "installment_count",
        F.coalesce("new_status", "status").alias("status"),
        "risk_level",
        "recommendation",
    )


# ---------------------------------------------------------------- disbursement and consolidation
def loan_disbursement(spark: SparkSession, base: str) -> DataFrame:
    """Disburse every approved proposal that can be, and return the instalments."""
    run = disburse(spark, read_table(spark, base, "credit_proposals"))
    contracts = spark.read.schema(schemas.CREDIT_CONTRACTS).parquet(f"{run}/credit_contracts_appended.parquet")
    due = spark.read.schema(schemas.INSTALLMENTS).parquet(f"{run}/installments_appended.parquet")
    return due.join(contracts.select("contract_id", "proposal_id"), "contract_id").select(
        "contract_id", "proposal_id", "installment_number", "due_date", "amount", "status"
    )


def disburse(spark: SparkSession, prop: DataFrame, root: str | None = None) -> str:
    """Write contracts, instalments, payments and the new proposals version as one committed run, and return its folder.

    On the proposals that it wrote, a further run disburses nothing.
    """

    def write(out: str) -> None:
        contracts = write_and_reload(L.new_contracts(prop, AS_OF), f"{out}/credit_contracts_appended.parquet")
        write_table(L.instalments(contracts, AS_OF), f"{out}/installments_appended.parquet")
        write_table(L.disbursements(contracts, "disbursement-service"), f"{out}/credit_transactions_appended.parquet")
        write_table(L.set_disbursed(prop, contracts, AS_OF), f"{out}/credit_proposals.parquet")

    return write_once(spark, root or new_output_dir(spark, "disbursement"), write)


def customer_consolidation(spark: SparkSession, base: str) -> DataFrame:
    """Merge customers who share a tax id and report for each who stays and how many proposals moved."""
    cust, prop = read_table(spark, base, "customers"), read_table(spark, base, "credit_proposals")
    return consolidate(spark, cust, prop, new_output_dir(spark, "consolidation"))


def consolidate(spark: SparkSession, cust: DataFrame, prop: DataFrame, out: str) -> DataFrame:
    """Write the customers who stay and the proposals under their ids to ``out``, and return the report.

    A customer who stays keeps all values; an 11-digit tax id is written in plain digits.  On the tables
    that it wrote, a further run merges nothing.
    """
    persons = write_and_reload(L.same_persons(cust), f"{out}/persons.parquet")
    stays = cust.join(persons.filter("kept_id = customer_id").select("customer_id", "tax_id"), "customer_id")
    write_table(conformed(stays.withColumn("cpf", F.coalesce("tax_id", "cpf")), schemas.CUSTOMERS), f"{out}/customers.parquet")
    gone = persons.filter("kept_id <> customer_id").select("customer_id", "kept_id")
    moved = prop.join(gone, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_id", "customer_id"))
    write_table(conformed(moved, schemas.CREDIT_PROPOSALS), f"{out}/credit_proposals.parquet")
    counts = prop.join(gone, "customer_id", "left_semi").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return persons.join(counts, "customer_id", "left").select("customer_id", "tax_id", "kept_id", F.coalesce("n", F.lit(0)).alias("moved_proposals"))


# ---------------------------------------------------------------- text extracts and generated tables
def load_text_proposals(spark: SparkSession, path: str) -> DataFrame:
    """Load a text extract of proposals into a new version of the canonical table and return it.

    Columns may carry the names of the SQL Server system in any case.  One that the extract leaves out
    gets its declared default; a NULL stays NULL and an empty text stays empty.
    """
    table = conform(read_text_extract(spark, path), "credit_proposals", AS_OF)
    return write_and_reload(table, f"{new_output_dir(spark, 'text_load')}/credit_proposals.parquet")


def generated_credit_tables(spark: SparkSession, base: str) -> DataFrame:
    """Generated customer and proposal tables with as many rows as those of ``base``.

    Writes both tables and returns the proposals with tax id, score and income of their customers, which
    follow from the customer's id without a join.
    """
    customers = read_table(spark, base, "customers").count()
    proposals = read_table(spark, base, "credit_proposals").count()
    out = new_output_dir(spark, "generated")
    write_table(G.generated_customers(spark, customers, AS_OF), f"{out}/customers.parquet")
    made = write_and_reload(G.generated_proposals(spark, proposals, customers, AS_OF), f"{out}/credit_proposals.parquet")
    return made.drop("updated_at", "analyzed_at", "analyzed_by").withColumns(G.customer_values(F.col("customer_id")))


# ---------------------------------------------------------------- proposal_approval
PROPOSAL_APPROVAL_SQL = """
SELECT proposal_id, customer_id, score,
       CASE WHEN score < 400 THEN 'REJECTED' ELSE 'APPROVED' END AS status,
       CAST(CASE WHEN score < 400 THEN NULL WHEN score < 600 THEN round(requested_amount * 0.8, 2)
                 ELSE requested_amount END AS DECIMAL(12,2)) AS approved_amount,
       CASE WHEN score > 700 THEN 'LOW' WHEN score > 500 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level,
       CASE WHEN score < 400 THEN 'REJECTED' ELSE 'APPROVED' END AS recommendation
FROM (
  SELECT p.proposal_id, p.customer_id, p.requested_amount,
         CAST(CASE WHEN c.customer_id IS NULL THEN 500 ELSE c.credit_score END AS INTEGER) AS score
  FROM credit_proposals p LEFT JOIN customers c ON c.customer_id = p.customer_id
  WHERE p.status = 'PENDING'
) WHERE score IS NOT NULL
"""


def proposal_approval(spark: SparkSession, base: str) -> DataFrame:
    """Decide every pending proposal, rewrite the proposals and append one analysis per decision.

    Writes the decisions, the new proposals version and the appended
    analyses; returns the decisions.  Rerunning on the new version decides
    nothing more.
    """
    out = approve_pending(
        spark,
        read_table(spark, base, "credit_proposals"),
        read_table(spark, base, "customers"),
        read_table(spark, base, "credit_analysis"),
    )
    return spark.read.parquet(f"{out}/decisions.parquet")


def approve_pending(spark: SparkSession, prop: DataFrame, cust: DataFrame, ana: DataFrame) -> str:
    """Decide all pending proposals; write decisions, new proposals and appended analyses.

    Returns the run folder.  The decisions are written first and the other
    tables derive from the written decisions, so the decision join runs once.
    """
    out = new_output_dir(spark, "proposal_approval")
    decided = write_and_reload(D.decide_proposals(prop, cust), f"{out}/decisions.parquet")
    write_table(D.apply_decisions(prop, decided, AS_OF), f"{out}/credit_proposals.parquet")
    write_table(D.record_analyses(decided, ana, AS_OF), f"{out}/credit_analysis_appended.parquet")
    return out


# ---------------------------------------------------------------- approval_then_summary
APPROVAL_THEN_SUMMARY_SQL = f"""
WITH d AS ({PROPOSAL_APPROVAL_SQL}),
p AS (SELECT CASE WHEN d.proposal_id IS NOT NULL THEN d.status ELSE cp.status END AS status
      FROM credit_proposals cp LEFT JOIN d ON d.proposal_id = cp.proposal_id)
SELECT 'customers' AS metric, COUNT(*) AS value FROM customers
UNION ALL SELECT 'proposals', COUNT(*) FROM p
UNION ALL SELECT 'analyses', (SELECT COUNT(*) FROM credit_analysis) + (SELECT COUNT(*) FROM d)
UNION ALL SELECT 'pending', COUNT(*) FROM p WHERE status = 'PENDING'
UNION ALL SELECT 'analyzing', COUNT(*) FROM p WHERE status = 'ANALYZING'
UNION ALL SELECT 'approved', COUNT(*) FROM p WHERE status = 'APPROVED'
UNION ALL SELECT 'rejected', COUNT(*) FROM p WHERE status = 'REJECTED'
"""


def approval_then_summary(spark: SparkSession, base: str) -> DataFrame:
    """Decide all pending proposals, then report the portfolio counters over the updated tables."""
    cust = read_table(spark, base, "customers")
    ana = read_table(spark, base, "credit_analysis")
    out = approve_pending(spark, read_table(spark, base, "credit_proposals"), cust, ana)
    new_prop = spark.read.schema(schemas.CREDIT_PROPOSALS).parquet(f"{out}/credit_proposals.parquet")
    appended = spark.read.schema(schemas.CREDIT_ANALYSIS).parquet(f"{out}/credit_analysis_appended.parquet")
    return credit.portfolio_summary(cust, new_prop, ana.unionByName(appended))


# ---------------------------------------------------------------- credit_analysis_service
CREDIT_ANALYSIS_SERVICE_SQL = """
SELECT p.proposal_id, p.customer_id, p.requested_amount, c.credit_score, c.monthly_income, c.cpf,
       CASE WHEN c.credit_score > 650 THEN 'LOW' WHEN c.credit_score > 500 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level,
       CASE WHEN c.credit_score > 600 THEN 'APPROVE' ELSE 'REJECT' END AS recommendation,
       CASE WHEN c.credit_score > 600 THEN 'APPROVED' ELSE 'REJECTED' END AS new_status
FROM credit_proposals p JOIN customers c ON c.customer_id = p.customer_id
WHERE p.status = 'PENDING' AND c.credit_score IS NOT NULL
"""


def credit_analysis_service(spark: SparkSession, base: str) -> DataFrame:
    """Score pending proposals that have a customer, record an analysis, set the status from it.

    Writes the scored rows, one appended AUTO analysis each and the new
    proposals version (status and analyzed_at only); returns the scored rows.
    """
    prop = read_table(spark, base, "credit_proposals")
    cust = read_table(spark, base, "customers")
    ana = read_table(spark, base, "credit_analysis")
    out = new_output_dir(spark, "credit_analysis_service")
    scored = write_and_reload(D.model_decisions(prop, cust), f"{out}/scored.parquet")
    write_table(D.apply_model_decisions(prop, scored, AS_OF), f"{out}/credit_proposals.parquet")
    write_table(D.record_analyses(scored, ana, AS_OF), f"{out}/credit_analysis_appended.parquet")
    return scored.drop("score")


# ---------------------------------------------------------------- apply_status_changes
APPLY_STATUS_CHANGES_SQL = """
WITH ch AS (
  SELECT proposal_id, CASE WHEN recommendation = 'APPROVE' THEN 'APPROVED' ELSE 'REJECTED' END AS status,
         ROW_NUMBER() OVER (PARTITION BY proposal_id ORDER BY created_at DESC NULLS LAST, analysis_id DESC) AS rn
  FROM credit_analysis WHERE recommendation IN ('APPROVE', 'REJECT')
)
SELECT p.proposal_id, p.status AS old_status, COALESCE(ch.status, p.status) AS status,
       COALESCE(ch.status, p.status) IS DISTINCT FROM p.status AS changed
FROM credit_proposals p LEFT JOIN ch ON ch.proposal_id = p.proposal_id AND ch.rn = 1
"""


def apply_status_changes(spark: SparkSession, base: str) -> DataFrame:
    """Apply status changes from analysis outcomes; the latest change per proposal wins.

    Writes the proposals with the status replaced and the one before it as an extra
    column; returns the per-proposal report (old status, new status, changed) from there.
    """
    prop = read_table(spark, base, "credit_proposals")
    changes = D.status_changes_from_analyses(read_table(spark, base, "credit_analysis"))
    state = write_and_reload(D.set_status(prop, changes), f"{new_output_dir(spark, 'apply_status_changes')}/credit_proposals.parquet")
    changed = ~F.col("status").eqNullSafe(F.col("old_status"))
    return state.select("proposal_id", "old_status", "status", changed.alias("changed"))


# ---------------------------------------------------------------- backfill_analyses


def backfill_analyses(spark: SparkSession, base: str) -> DataFrame:
    """One derived analysis per non-pending proposal, bucketed from the proposal id."""
    return D.backfill_analyses(read_table(spark, base, "credit_proposals"), AS_OF)

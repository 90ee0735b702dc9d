"""Declared schemas of every table the library reads or writes.

Extracts are always read with these schemas, never inferred, so a column that
changes type upstream fails loudly instead of silently changing results.
Money is ``decimal(12,2)`` (credit) or ``decimal(10,2)`` (shop); timestamps are
``timestamp_ntz`` holding UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(12, 2)
_SHOP_MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _struct(
    ("customer_id", T.LongType()),
    ("cpf", T.StringType()),
    ("full_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("birth_date", T.DateType()),
    ("credit_score", T.IntegerType()),
    ("monthly_income", _MONEY),
    ("created_at", _TS),
    ("updated_at", _TS),
)

CREDIT_PROPOSALS = _struct(
    ("proposal_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("requested_amount", _MONEY),
    ("approved_amount", _MONEY),
    ("interest_rate", T.DecimalType(5, 2)),
    ("installment_count", T.IntegerType()),
    ("status", T.StringType()),
    ("proposal_type", T.StringType()),
    ("created_at", _TS),
    ("updated_at", _TS),
    ("analyzed_at", _TS),
    ("analyzed_by", T.StringType()),
)

CREDIT_ANALYSIS = _struct(
    ("analysis_id", T.LongType()),
    ("proposal_id", T.LongType()),
    ("analysis_type", T.StringType()),
    ("score", T.IntegerType()),
    ("risk_level", T.StringType()),
    ("recommendation", T.StringType()),
    ("observations", T.StringType()),
    ("processing_time_ms", T.IntegerType()),
    ("created_at", _TS),
)

AUDIT_LOG = _struct(
    ("log_id", T.LongType()),
    ("entity_type", T.StringType()),
    ("entity_id", T.LongType()),
    ("action", T.StringType()),
    ("user_service", T.StringType()),
    ("changes", T.StringType()),
    ("created_at", _TS),
)

CREDIT_CONTRACTS = _struct(
    ("contract_id", T.LongType()),
    ("proposal_id", T.LongType()),
    ("contract_number", T.StringType()),
    ("principal_amount", _MONEY),
    ("interest_rate", T.DecimalType(5, 2)),
    ("installment_count", T.IntegerType()),
    ("installment_value", _MONEY),
    ("first_due_date", T.DateType()),
    ("status", T.StringType()),
    ("disbursed_at", _TS),
    ("created_at", _TS),
)

INSTALLMENTS = _struct(
    ("installment_id", T.LongType()),
    ("contract_id", T.LongType()),
    ("installment_number", T.IntegerType()),
    ("due_date", T.DateType()),
    ("amount", _MONEY),
    ("paid_amount", _MONEY),
    ("paid_at", _TS),
    ("status", T.StringType()),
    ("days_overdue", T.IntegerType()),
    ("created_at", _TS),
)

CREDIT_TRANSACTIONS = _struct(
    ("transaction_id", T.LongType()),
    ("contract_id", T.LongType()),
    ("transaction_type", T.StringType()),
    ("amount", _MONEY),
    ("description", T.StringType()),
    ("processed_by", T.StringType()),
    ("created_at", _TS),
)

SHOP_ORDERS = _struct(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("amount", _SHOP_MONEY),
    ("status", T.StringType()),
    ("created_at", _TS),
)

ORDER_ITEMS = _struct(
    ("item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("price", _SHOP_MONEY),
)

INVENTORY = _struct(
    ("product_id", T.LongType()),
    ("stock", T.IntegerType()),
    ("last_updated", _TS),
)

_SNAPSHOT = (("instance", T.StringType()), ("snapshot_ts", _TS))

QUERY_STATS = _struct(
    *_SNAPSHOT,
    ("sql_handle", T.StringType()),
    ("plan_handle", T.StringType()),
    ("statement_start_offset", T.LongType()),
    ("statement_end_offset", T.LongType()),
    ("execution_count", T.LongType()),
    ("total_elapsed_time", T.LongType()),
    ("max_elapsed_time", T.LongType()),
    ("total_worker_time", T.LongType()),
    ("total_logical_reads", T.LongType()),
    ("total_physical_reads", T.LongType()),
    ("total_logical_writes", T.LongType()),
    ("last_execution_time", _TS),
    ("db_name", T.StringType()),
    ("batch_text", T.StringType()),
    ("usecounts", T.LongType()),
    ("size_in_bytes", T.LongType()),
    ("query_plan", T.StringType()),
)

SESSION_ACTIVITY = _struct(
    *_SNAPSHOT,
    ("session_id", T.LongType()),
    ("login_name", T.StringType()),
    ("host_name", T.StringType()),
    ("program_name", T.StringType()),
    ("session_status", T.StringType()),
    ("cpu_time", T.LongType()),
    ("memory_usage", T.LongType()),
    ("last_request_start_time", _TS),
    ("last_request_end_time", _TS),
    ("is_user_process", T.BooleanType()),
    ("open_transaction_count", T.LongType()),
    ("database_name", T.StringType()),
    ("request_status", T.StringType()),
    ("command", T.StringType()),
    ("request_cpu_time", T.LongType()),
    ("total_elapsed_time", T.LongType()),
    ("wait_type", T.StringType()),
    ("wait_time", T.LongType()),
    ("blocking_session_id", T.LongType()),
    ("sql_handle", T.StringType()),
    ("sql_text", T.StringType()),
    ("is_collector", T.BooleanType()),
)

WAIT_STATS = _struct(
    *_SNAPSHOT,
    ("wait_type", T.StringType()),
    ("wait_time_ms", T.LongType()),
    ("waiting_tasks_count", T.LongType()),
    ("max_wait_time_ms", T.LongType()),
    ("signal_wait_time_ms", T.LongType()),
)

PERF_COUNTERS = _struct(
    *_SNAPSHOT,
    ("object_name", T.StringType()),
    ("counter_name", T.StringType()),
    ("instance_name", T.StringType()),
    ("cntr_type", T.LongType()),
    ("cntr_value", T.LongType()),
)

PG_TABLES = _struct(
    *_SNAPSHOT,
    ("schemaname", T.StringType()),
    ("relname", T.StringType()),
    ("seq_scan", T.LongType()),
    ("seq_tup_read", T.LongType()),
    ("idx_scan", T.LongType()),
    ("idx_tup_fetch", T.LongType()),
    ("n_live_tup", T.LongType()),
    ("n_dead_tup", T.LongType()),
    ("heap_blks_read", T.LongType()),
    ("heap_blks_hit", T.LongType()),
    ("table_bytes", T.LongType()),
    ("total_bytes", T.LongType()),
    ("last_vacuum", _TS),
    ("last_autovacuum", _TS),
    ("last_analyze", _TS),
)

METRIC_SAMPLES = _struct(
    ("metric", T.StringType()),
    ("labels", T.StringType()),
    ("ts", _TS),
    ("value", T.DoubleType()),
)

def _entries(*fields: tuple[str, T.DataType]) -> T.ArrayType:
    """A list of entries that one snapshot holds."""
    return T.ArrayType(_struct(*fields))


_TEXT, _LONG, _REAL = T.StringType(), T.LongType(), T.DoubleType()

PG_SNAPSHOTS = _struct(
    *_SNAPSHOT,
    (
        "pg_statements",
        _entries(
            ("queryid", _LONG),
            ("query", _TEXT),
            ("calls", _LONG),
            ("rows", _LONG),
            ("total_exec_time", _REAL),
            ("mean_exec_time", _REAL),
            ("stddev_exec_time", _REAL),
            ("shared_blks_hit", _LONG),
            ("shared_blks_read", _LONG),
        ),
    ),
    (
        "pg_activity",
        _entries(
            ("pid", _LONG),
            ("datname", _TEXT),
            ("usename", _TEXT),
            ("state", _TEXT),
            ("wait_event_type", _TEXT),
            ("wait_event", _TEXT),
            ("query", _TEXT),
            ("query_start", _TS),
            ("blocked_by", T.ArrayType(_LONG)),
            ("is_collector", T.BooleanType()),
        ),
    ),
    (
        "pg_indexes",
        _entries(("schemaname", _TEXT), ("relname", _TEXT), ("indexrelname", _TEXT), ("idx_scan", _LONG), ("index_bytes", _LONG)),
    ),
)

MSSQL_SNAPSHOTS = _struct(
    *_SNAPSHOT,
    (
        "index_catalog",
        _entries(
            ("object_id", _LONG),
            ("index_id", _LONG),
            ("table_name", _TEXT),
            ("index_name", _TEXT),
            ("type_desc", _TEXT),
            ("is_user_table", T.BooleanType()),
        ),
    ),
    (
        "index_usage",
        _entries(
            ("object_id", _LONG),
            ("index_id", _LONG),
            ("user_seeks", _LONG),
            ("user_scans", _LONG),
            ("user_lookups", _LONG),
            ("user_updates", _LONG),
        ),
    ),
    (
        "index_physical",
        _entries(
            ("object_id", _LONG),
            ("index_id", _LONG),
            ("partition_number", _LONG),
            ("index_type_desc", _TEXT),
            ("avg_fragmentation_in_percent", _REAL),
            ("page_count", _LONG),
        ),
    ),
    ("missing_index_groups", _entries(("index_group_handle", _LONG), ("index_handle", _LONG))),
    (
        "missing_index_group_stats",
        _entries(
            ("group_handle", _LONG),
            ("user_seeks", _LONG),
            ("user_scans", _LONG),
            ("avg_total_user_cost", _REAL),
            ("avg_user_impact", _REAL),
        ),
    ),
    (
        "missing_index_details",
        _entries(
            ("index_handle", _LONG),
            ("database_id", _LONG),
            ("db_name", _TEXT),
            ("table_name", _TEXT),
            ("equality_columns", _TEXT),
            ("inequality_columns", _TEXT),
            ("included_columns", _TEXT),
        ),
    ),
    ("databases", _entries(("database_id", _LONG), ("db_name", _TEXT))),
    ("buffer_pages", _entries(("database_id", _LONG), ("file_id", _LONG), ("page_id", _LONG))),
    (
        "locks",
        _entries(
            ("lock_owner_address", _TEXT),
            ("request_session_id", _LONG),
            ("resource_type", _TEXT),
            ("resource_description", _TEXT),
            ("request_mode", _TEXT),
            ("request_status", _TEXT),
        ),
    ),
    (
        "waiting_tasks",
        _entries(
            ("waiting_task_address", _TEXT),
            ("session_id", _LONG),
            ("wait_type", _TEXT),
            ("resource_address", _TEXT),
            ("blocking_session_id", _LONG),
        ),
    ),
)

QUERY_SAMPLES = _struct(
    ("sample_id", _LONG),
    ("instance", _TEXT),
    ("sample_ts", _TS),
    ("statement", _TEXT),
    ("duration_ms", _REAL),
    ("wait_type", _TEXT),
    ("wait_ms", _REAL),
)

SPANS = _struct(("trace_id", _TEXT), ("span_id", _TEXT), ("service", _TEXT), ("resource", _TEXT), ("duration_ms", _REAL))

#: Declared schema of every named table.
TABLES: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "credit_proposals": CREDIT_PROPOSALS,
    "credit_analysis": CREDIT_ANALYSIS,
    "audit_log": AUDIT_LOG,
    "credit_contracts": CREDIT_CONTRACTS,
    "installments": INSTALLMENTS,
    "credit_transactions": CREDIT_TRANSACTIONS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "inventory": INVENTORY,
    "query_stats": QUERY_STATS,
    "session_activity": SESSION_ACTIVITY,
    "wait_stats": WAIT_STATS,
    "perf_counters": PERF_COUNTERS,
    "pg_tables": PG_TABLES,
    "metric_samples": METRIC_SAMPLES,
    "pg_snapshots": PG_SNAPSHOTS,
    "mssql_snapshots": MSSQL_SNAPSHOTS,
    "query_samples": QUERY_SAMPLES,
    "spans": SPANS,
}

"""Declared-constraint checks as a table of violations.

Parquet enforces no keys, so the credit tables' declared constraints are
checked after loading.  Every check is a grouped count or an anti join, and
each returns rows ``(table_name, rule, column_name, row_key)`` where
``row_key`` is the offending row's first column as decimal text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared NOT NULL columns per table.
NOT_NULL = {
    "customers": ["customer_id", "cpf", "full_name"],
    "credit_proposals": ["proposal_id", "customer_id", "requested_amount", "status"],
    "credit_analysis": ["analysis_id", "proposal_id"],
}

# Declared maximum text lengths (characters).
MAX_LENGTH = {
    "customers": {"cpf": 11, "full_name": 200, "email": 100, "phone": 20},
    "credit_proposals": {"status": 50, "proposal_type": 50, "analyzed_by": 100},
    "credit_analysis": {"analysis_type": 50, "risk_level": 20, "recommendation": 50},
}

# Declared unique columns (besides the primary key).
UNIQUE = {"customers": ["cpf"]}

# Declared foreign keys: (table, column) -> (parent table, parent key).
FOREIGN_KEYS = {
    ("credit_proposals", "customer_id"): ("customers", "customer_id"),
    ("credit_analysis", "proposal_id"): ("credit_proposals", "proposal_id"),
}


def _rows(df: DataFrame, table: str, rule: str, column: str, key_col) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        F.col(key_col).cast("string").alias("row_key") if isinstance(key_col, str) else key_col.cast("string").alias("row_key"),
    )


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """All violations of the declared constraints of ``tables``, each once.

    Row-level rules (not null, length) are evaluated together in one scan
    per table; key and foreign-key rules are one grouped count or anti join each.
    """
    parts: list[DataFrame] = []
    for name, df in tables.items():
        pk = df.columns[0]
        checks = [(F.col(c).isNull(), "not_null", c) for c in NOT_NULL.get(name, [])]
        checks += [(F.char_length(c) > limit, "length", c) for c, limit in MAX_LENGTH.get(name, {}).items()]
        hits = F.filter(
            F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"))) for cond, rule, c in checks]),
            lambda x: x.isNotNull(),
        )
        row_level = df.select(F.col(pk).cast("string").alias("row_key"), F.explode(hits).alias("v")).select(
            F.lit(name).alias("table_name"), "v.rule", "v.column_name", "row_key"
        )
        parts.append(row_level)
        dup = df.filter(F.col(pk).isNotNull()).groupBy(pk).count().filter(F.col("count") > 1)
        parts.append(_rows(dup, name, "primary_key", pk, pk))
        for c in UNIQUE.get(name, []):
            shared = df.filter(F.col(c).isNotNull()).groupBy(c).count().filter(F.col("count") > 1).select(c)
            parts.append(_rows(df.join(shared, c, "left_semi"), name, "unique", c, pk))
    for (child, c), (parent, key) in FOREIGN_KEYS.items():
        if child in tables and parent in tables:
            ch = tables[child]
            orphans = ch.filter(F.col(c).isNotNull()).join(
                tables[parent].select(F.col(key).alias(c)).filter(F.col(c).isNotNull()), c, "left_anti"
            )
            parts.append(_rows(orphans, child, "foreign_key", c, ch.columns[0]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()

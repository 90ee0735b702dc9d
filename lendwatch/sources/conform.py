"""Mapping extracts from either source dialect onto the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch.operators.credit import ts_lit
from lendwatch.sources import schemas

# Declared defaults of columns that a source may omit: timestamps take the as-of time.
_TIME_DEFAULTS = {"created_at", "updated_at", "last_updated"}
_VALUE_DEFAULTS = {("installments", "days_overdue"): 0, ("shop_orders", "status"): "pending"}


def _norm(name: str) -> str:
    return name.replace("_", "").lower()


# PascalCase names that do not reduce to the snake_case name by dropping underscores.
_ALIASES = {
    "customers": {"name": "full_name", "score": "credit_score", "income": "monthly_income"},
    "credit_proposals": {"amount": "requested_amount", "type": "proposal_type", "rate": "interest_rate"},
    "shop_orders": {"orderdate": "created_at", "totalamount": "amount"},
}


def conform(df: DataFrame, table: str, as_of) -> DataFrame:
    """Select ``df`` as table ``table``: canonical names, declared types, defaults for omitted columns.

    Columns match by name ignoring case and underscores (``CustomerID`` is
    ``customer_id``), plus a few dialect aliases.  A column the source omits
    gets its declared default (timestamps ``as_of``); an explicit NULL stays NULL.
    """
    schema = schemas.TABLES[table]
    by_norm = {_norm(c): c for c in df.columns}
    aliases = {_norm(k): v for k, v in _ALIASES.get(table, {}).items()}
    for n, target in aliases.items():
        if n in by_norm and _norm(target) not in by_norm:
            by_norm[_norm(target)] = by_norm[n]
    cols = []
    for f in schema.fields:
        src = by_norm.get(_norm(f.name))
        if src is not None:
            cols.append(F.col(src).cast(f.dataType).alias(f.name))
        elif f.name in _TIME_DEFAULTS:
            cols.append(ts_lit(as_of).cast(f.dataType).alias(f.name))
        elif (table, f.name) in _VALUE_DEFAULTS:
            cols.append(F.lit(_VALUE_DEFAULTS[(table, f.name)]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)

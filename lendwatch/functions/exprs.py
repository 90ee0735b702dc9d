"""Shared Column expressions.

All helpers build built-in Spark expressions, so they stay inside whole-stage
code generation.  Decimal results are computed in exact decimal arithmetic and
rounded once; ``F.round`` on decimals rounds half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(num: str | Column, den: str | Column) -> Column:
    """Integer division truncating toward zero (``div``); NULL when the divisor is 0."""
    num, den = col(num), col(den)
    return F.when(den != 0, F.call_function("div", num.cast("long"), den.cast("long")))


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values as a double, taken from the exact sum.

    ``avg`` of a decimal is rounded to 6 places before any cast; dividing the
    exact decimal sum keeps full double precision.
    """
    c = col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def _rounded_quotient(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` of whole-number decimals, rounded once, half away from zero, to ``scale`` places."""
    whole = "decimal(38,0)"
    top, bottom = F.abs(num).cast(whole) * F.lit(2 * 10**scale), F.abs(den).cast(whole)
    units = F.call_function("div", top + bottom, bottom * F.lit(2)) * F.signum(num).cast("int") * F.signum(den).cast("int")
    return F.when(den != 0, units.cast(whole) / F.lit(10**scale).cast("decimal(10,0)"))


def rounded_mean(c: str | Column, scale: int, out_type: str) -> Column:
    """Mean of the non-null values (of up to 2 places) rounded half away from zero to ``scale`` places."""
    c = col(c)
    return _rounded_quotient((F.sum(c.cast("decimal(26,2)")) * 100).cast("decimal(38,0)"), F.count(c) * 100, scale).cast(out_type)


def rounded_int_mean(c: str | Column) -> Column:
    """Mean of an integer column rounded half away from zero to a whole number."""
    c = col(c)
    return _rounded_quotient(F.sum(c.cast("decimal(26,0)")), F.count(c), 0).cast("bigint")


def truncated_mean(c: str | Column, out_type: str = "int") -> Column:
    """Integer mean truncated toward zero, as integer ``AVG`` does; NULL without values."""
    c = col(c)
    return int_div(F.sum(c.cast("long")), F.count(c)).cast(out_type)


def rounded_pct(part: str | Column, whole: str | Column, out_type: str = "decimal(5,2)") -> Column:
    """``part × 100 / whole`` rounded half away from zero to 2 places; NULL when ``whole`` is 0."""
    return _rounded_quotient(col(part).cast("decimal(26,0)") * 100, col(whole), 2).cast(out_type)


def round_half_away(c: str | Column, scale: int, out_type: str) -> Column:
    """Round a decimal-valued expression half away from zero."""
    return F.round(col(c), scale).cast(out_type)


def exact_ratio(num: str | Column, den: str | Column, scale: int, out_type: str) -> Column:
    """``num / den`` computed in decimals and rounded half away from zero."""
    num, den = col(num), col(den)
    millionths = lambda c: (c.cast("decimal(26,6)") * 1_000_000).cast("decimal(32,0)")
    return _rounded_quotient(millionths(num), millionths(den), scale).cast(out_type)


def readable_size(b: str | Column) -> Column:
    """Human-readable byte count, moving up a unit at 10,240 and rounding half up.

    Below 10,240 the value is shown as ``'<b> bytes'``.  Otherwise the count is
    taken in half-kilobytes and divided by 1024 while it is at least 20,479,
    up to petabytes, and shown as ``'<(h + 1) div 2> <unit>'``.
    """
    b = col(b).cast("long")
    units = ["kB", "MB", "GB", "TB", "PB"]
    halves = [F.call_function("div", b, F.lit(512).cast("long"))]
    for _ in units[1:]:
        halves.append(F.call_function("div", halves[-1], F.lit(1024).cast("long")))

    def shown(h: Column, unit: str) -> Column:
        return F.concat(F.call_function("div", h + 1, F.lit(2).cast("long")).cast("string"), F.lit(" " + unit))

    expr = shown(halves[-1], units[-1])
    for h, unit in reversed(list(zip(halves[:-1], units[:-1]))):
        expr = F.when(h < 20479, shown(h, unit)).otherwise(expr)
    return F.when(b < 10240, F.concat(b.cast("string"), F.lit(" bytes"))).otherwise(expr)


def canonical_labels(labels_json: str | Column) -> Column:
    """A label set written as ``key=value`` entries sorted by key, joined by commas.

    The input is a JSON object of label names to text values; entry order in
    the input does not matter, so equal label sets give equal text.
    """
    return label_text(label_map(labels_json))


def label_map(labels_json: str | Column) -> Column:
    """The map of a label set that is stored as a JSON object."""
    return F.from_json(col(labels_json), "map<string,string>")


def label_text(labels: str | Column) -> Column:
    """A map of labels as ``key=value`` entries sorted by key, joined by commas; for reading, not for parsing."""
    entries = F.array_sort(F.map_entries(col(labels)))
    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"])), ",")


def label_json(labels: str | Column) -> Column:
    """A map of labels as a JSON object with its names in ascending order; any value can be read back."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(col(labels)))))


def top_n_per_group(
    df: DataFrame,
    partition_by: list[str | Column],
    order_by: list[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group, numbered 1..n in ``rank_col``.

    ``row_number() <= n`` lets Spark insert a partial per-group limit before
    the shuffle, so each task ships at most ``n`` rows per group even when one
    group holds most of the data.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_n(df: DataFrame, order_by: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order_by`` order, numbered 1..n.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most ``n`` rows per task; the numbering window then runs over ≤ n rows.
    """
    limited = df.orderBy(*order_by).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def _unit_high_byte(data: Column, unit: Column) -> Column:
    # Little-endian: the high byte of code unit k is byte 2k + 1 (0-based).
    return F.conv(F.hex(F.substr(data, (unit * 2 + 2).cast("int"), F.lit(1))), 16, 10).cast("int")


def with_utf16_slice(df: DataFrame, out: str, text: str, start_unit: Column, n_units: Column) -> DataFrame:
    """Add column ``out``: ``n_units`` UTF-16 code units of ``text`` from 0-based unit ``start_unit``.

    Works on the UTF-16LE bytes, so characters outside the basic plane count
    as two units as they do in the source system.  The encoded bytes and the
    cut points are columns of their own, so each row is encoded once.  ``start_unit`` and ``n_units`` may refer to
    ``_u16_units``, the text's length in code units.  A surrogate half left
    alone by the cut is dropped.
    """
    zero = F.lit(0).cast("long")
    d = df.withColumn("_u16", F.encode(F.col(text), "UTF-16LE"))
    d = d.withColumn("_u16_units", F.call_function("div", F.octet_length("_u16").cast("long"), F.lit(2).cast("long")))
    d = d.withColumn("_u16_b", F.greatest(start_unit.cast("long"), zero))
    d = d.withColumn("_u16_e", F.least(F.col("_u16_b") + F.greatest(n_units.cast("long"), zero), F.col("_u16_units")))
    first_hi = _unit_high_byte(F.col("_u16"), F.col("_u16_b"))
    last_hi = _unit_high_byte(F.col("_u16"), F.col("_u16_e") - 1)
    d = d.withColumn(
        "_u16_b2",
        F.when((F.col("_u16_e") > F.col("_u16_b")) & first_hi.between(0xDC, 0xDF), F.col("_u16_b") + 1).otherwise(F.col("_u16_b")),
    )
    d = d.withColumn(
        "_u16_e2",
        F.when((F.col("_u16_e") > F.col("_u16_b2")) & last_hi.between(0xD8, 0xDB), F.col("_u16_e") - 1).otherwise(F.col("_u16_e")),
    )
    piece = F.substr(F.col("_u16"), (F.col("_u16_b2") * 2 + 1).cast("int"), ((F.col("_u16_e2") - F.col("_u16_b2")) * 2).cast("int"))
    d = d.withColumn(
        out,
        F.when(F.col("_u16").isNull(), F.lit(None).cast("string"))
        .when(F.col("_u16_e2") > F.col("_u16_b2"), F.decode(piece, "UTF-16LE"))
        .otherwise(F.lit("")),
    )
    return d.drop("_u16", "_u16_units", "_u16_b", "_u16_e", "_u16_b2", "_u16_e2")

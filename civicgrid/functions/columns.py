"""Column expressions shared by every pipeline.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that upstream systems write instead of leaving a district empty.
MISSING_DISTRICT_TEXTS = ["", "none", "nan"]

# Texts of disease_outbreak that mean "no outbreak" after trim and lower-case.
NO_OUTBREAK_TEXTS = ["", "none", "null", "nan"]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num(c: str | Column) -> Column:
    """A double with NaN turned into NULL, so it cannot win a comparison."""
    x = col_(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def clip(x: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """NULL-preserving clamp (``least``/``greatest`` would turn NULL into a bound)."""
    out = x
    if lo is not None and hi is not None:
        return F.when(x < lo, F.lit(float(lo))).when(x > hi, F.lit(float(hi))).otherwise(x)
    if lo is not None:
        out = F.when(x < lo, F.lit(float(lo))).otherwise(x)
    if hi is not None:
        out = F.when(x > hi, F.lit(float(hi))).otherwise(x)
    return out


def is_whole_json(text: str | Column) -> Column:
    """Whether the text is one JSON value and nothing else.

    Spark's parsers stop after the first value and ignore what follows. Text
    behind a value can close or continue a list or an object around it, but
    never both kinds, so the value is read inside each.
    """
    t = col_(text)
    in_list = F.json_array_length(F.concat(F.lit("["), t, F.lit("]")))
    in_object = F.json_object_keys(F.concat(F.lit('{"value":'), t, F.lit("}")))
    return F.coalesce(in_list == 1, F.lit(False)) & in_object.isNotNull()


def district_key(c: str | Column) -> Column:
    """Comparable district key: white-space runs made one space, trimmed, lower-cased.

    Empty text and the placeholder texts ``none`` / ``nan`` become NULL.
    """
    k = F.lower(F.trim(F.regexp_replace(col_(c), r"\s+", " ")))
    return F.when(k.isin(MISSING_DISTRICT_TEXTS), F.lit(None).cast("string")).otherwise(k)


def week_start(d: str | Column, anchor_dow: int = 3) -> Column:
    """First day of the week containing ``d``; weeks start on ``anchor_dow``.

    ``anchor_dow`` uses Spark's ``dayofweek`` numbering (Sunday = 1), so the
    default 3 gives Tuesday-to-Monday weeks.
    """
    d = col_(d)
    return F.date_sub(d, F.pmod(F.dayofweek(d) - F.lit(anchor_dow), F.lit(7)))


def outbreak_flag(c: str | Column) -> Column:
    """1 when the disease text names an outbreak, else 0."""
    t = F.lower(F.trim(col_(c)))
    return F.when(t.isNotNull() & ~t.isin(NO_OUTBREAK_TEXTS), 1).otherwise(0)


def round_half_even(x: Column, k: int = 0) -> Column:
    return F.bround(x, k)


def round_half_up(x: Column, k: int = 0) -> Column:
    """``floor(x * 10^k + 0.5) / 10^k``, the rounding a JavaScript client shows."""
    if k == 0:
        return F.floor(x + F.lit(0.5)).cast("double")
    scale = float(10 ** k)
    return F.floor(x * scale + F.lit(0.5)) / scale


def dashboard_band(risk: Column) -> Column:
    """Dashboard level of a 0-100 risk: >= 70 critical, >= 50 high, >= 30 medium."""
    return (
        F.when(risk.isNull(), F.lit(None).cast("string"))
        .when(risk >= 70, "critical")
        .when(risk >= 50, "high")
        .when(risk >= 30, "medium")
        .otherwise("low")
    )


def outbreak_band(pct: Column) -> Column:
    """Outbreak level of a percentage: > 80 critical, > 60 high, > 40 medium."""
    return (
        F.when(pct > 80, "critical")
        .when(pct > 60, "high")
        .when(pct > 40, "medium")
        .otherwise("low")
    )


def fiscal_year_key(c: str | Column) -> Column:
    """Sortable year of a free-text fiscal year.

    A plain number gives its integer value; otherwise the largest run of
    exactly four digits ('2024-2025' -> 2025, 'FY 2024-25' -> 2024).
    """
    t = F.trim(col_(c))
    plain = F.when(t.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), t.try_cast("double").cast("int"))
    groups = F.regexp_extract_all(t, F.lit(r"(?<!\d)(\d{4})(?!\d)"), 1)
    largest = F.array_max(F.transform(groups, lambda g: g.cast("int")))
    return F.coalesce(plain, largest)


def parse_count(c: str | Column) -> Column:
    """Whole number from text such as ' 5,333,122 '; other text gives NULL."""
    t = F.regexp_replace(F.trim(col_(c)), ",", "")
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("bigint"))


def table_stat(df, agg: Column) -> Column:
    """A table-wide aggregate used as a scalar in per-row expressions.

    Spark plans it as a scalar subquery, runs it once, merges subqueries over
    the same input into one pass, and inlines the single value, so no join and
    no single-partition window is needed.
    """
    return df.select(agg).scalar()


def minmax_scaled(x: Column, lo: Column, hi: Column) -> Column:
    """(x - min) / (max - min); NULL stays NULL.

    A constant or empty column, or one with an infinite bound, gives 0 on
    every row, missing ones included.
    """
    degenerate = (
        lo.isNull() | hi.isNull() | (hi == lo)
        | (F.abs(lo) == float("inf")) | (F.abs(hi) == float("inf"))
    )
    return F.when(degenerate, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def with_minmax(df, cols: list[str], out: dict[str, str] | None = None):
    """Add ``mm_<col>`` (or the names in ``out``) scaled over the whole frame."""
    names = out or {c: f"mm_{c}" for c in cols}
    exprs = {}
    for c in cols:
        lo = table_stat(df, F.min(num(c)))
        hi = table_stat(df, F.max(num(c)))
        exprs[names[c]] = minmax_scaled(num(c), lo, hi)
    return df.withColumns(exprs)

"""Finding a table's columns by their role when they have other names, or are missing.

Uploaded tables rarely keep to the warehouse's column names. For each column
that a table should have, these are tried in turn:

1. its own name, whatever its case, spaces and punctuation;
2. other names that are known for it;
3. for the date that rows are counted by: a name that speaks of a date or
   time, then any column of a date type.

A column that goes by one expected name is never taken for another, so a
resolution date does not stand in for a missing request date. A column that
is absent altogether may be worked out from others.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

OTHER_NAMES = {
    "district": ["district_name"],
    "total_population": ["population"],
}

# The date by which each table's rows are counted, and other names for it.
MAIN_DATE = {
    "health_facilities": "report_date",
    "citizen_services_requests": "request_date",
    "environment_monitoring": "last_inspection_date",
    "public_safety_reports": "last_updated",
    "agriculture_insights": "last_updated",
    "maintenance_work_orders": "start_date",
}
DATE_NAMES = ["report_date", "request_date", "last_updated", "inspection_date", "last_inspection_date", "date", "event_date"]
SOUNDS_LIKE_DATE = re.compile("date|time|updated")


def plain(name: str) -> str:
    """``name`` without case, spaces and punctuation."""
    return re.sub(r"[\W_]+", "", name).lower()


def find_columns(df: DataFrame, table: str, expected: list[str]) -> dict[str, str]:
    """Which column of ``df`` has the role of each of the ``expected`` ones; those without any are left out."""
    free = {}
    for name in df.columns:
        free.setdefault(plain(name), name)
    found = {c: free.pop(plain(c)) for c in expected if plain(c) in free}
    for column in expected:
        known = [plain(n) for n in OTHER_NAMES.get(column, []) if plain(n) in free]
        if column not in found and known:
            found[column] = free.pop(known[0])
    date = MAIN_DATE.get(table)
    if date in expected and date not in found:
        kinds = {f.name: f.dataType for f in df.schema}
        choices = [
            *(free[plain(n)] for n in DATE_NAMES if plain(n) in free),
            *(name for key, name in free.items() if SOUNDS_LIKE_DATE.search(key)),
            *(name for name in free.values() if isinstance(kinds[name], (DateType, TimestampType, TimestampNTZType))),
        ]
        if choices:
            found[date] = choices[0]
    return found


def _mid_year(year: Column) -> Column:
    return F.when(year.between(1, 9999), F.make_date(year, F.lit(7), F.lit(1)))


def worked_out(table: str, column: str, have: dict[str, Column]) -> Column | None:
    """An absent column as far as other columns tell it: a maintenance date is put in the middle of its year."""
    if (table, column) == ("infrastructure_roads", "last_maintenance_date") and "last_maintenance_year" in have:
        return _mid_year(have["last_maintenance_year"].try_cast("int"))
    return None


def conform_table(df: DataFrame, table: str, schema: StructType, keep: list[str] | None = None, required: tuple[str, ...] = (), absent: dict[str, object] | None = None) -> DataFrame:
    """``df`` with the columns of ``schema``, each found by its role and cast to its type.

    Columns that ``df`` lacks are worked out from others, take their value in
    ``absent``, or are NULL; if they are ``required``, that is an error.
    Columns named in ``keep`` are carried in front unchanged.
    """
    found = find_columns(df.drop(*(keep or [])), table, schema.fieldNames())
    if missing := sorted(set(required) - set(found)):
        raise ValueError(f"{table} has no column for: {', '.join(missing)}; it has {', '.join(df.columns)}")
    have = {column: F.col("`" + name.replace("`", "``") + "`") for column, name in found.items()}
    columns = [F.col(k) for k in keep or []]
    for field in schema.fields:
        value = have.get(field.name)
        if value is None:
            value = worked_out(table, field.name, have)
        if value is None:
            value = F.lit((absent or {}).get(field.name))
        columns.append(value.try_cast(field.dataType).alias(field.name))
    return df.select(*columns)

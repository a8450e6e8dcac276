"""Date parsing of the feeds' time strings.

Feed times are ``YYYYMMDDHHMMSS`` text and only the first eight characters
carry the date.  Anything else (a dashed timestamp, a truncated value) gives
NULL instead of failing the job, so such rows can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prefix_date(col: Column | str) -> Column:
    """Date of the first 8 characters as ``yyyyMMdd``; NULL when they are no valid date."""
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(c, 1, 8)
    return F.when(head.rlike("^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))


def iso_date(col: Column | str) -> Column:
    """Date of ``yyyy-MM-dd`` text; NULL when invalid."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def lit_date(value: str) -> Column:
    return F.to_date(F.lit(value))


# DuckDB forms of the same parsing, for the reference SQL of the queries.
SQL_PREFIX_DATE = (
    "CASE WHEN regexp_full_match(substr({c}, 1, 8), '[0-9]{{8}}') "
    "THEN try_strptime(substr({c}, 1, 8), '%Y%m%d')::DATE END"
)


def sql_prefix_date(col: str) -> str:
    return SQL_PREFIX_DATE.format(c=col)

"""Day-partitioned writes: replacing days, clearing emptied days, and the run log on failure.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from ledgerflow.sinks.tables import replace_days, run_audit, run_logged, write_by_day
from ledgerflow.sources.tables import TARGET_SCHEMAS

SCHEMA = T.StructType([T.StructField("biz_date", T.DateType()), T.StructField("account", T.StringType()),
                       T.StructField("value", T.LongType())])
D = [dt.date(2024, 3, d) for d in (4, 5, 6)]


def _table(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("biz_date", "account", "value").collect())


def test_replace_days_replaces_clears_and_keeps_other_days(spark, tmp_path):
    path = str(tmp_path / "t")
    write_by_day(spark.createDataFrame([(D[0], "a", 1), (D[1], "a", 2), (D[2], "a", 3), (D[2], "b", 4)], SCHEMA),
                 path, cluster=True)
    fresh = spark.createDataFrame([(D[1], "a", 20), (D[1], "c", 21)], SCHEMA)
    emptied = replace_days(fresh, path, D[1].isoformat(), D[2].isoformat())
    assert emptied == [D[2].isoformat()]
    assert _table(spark, path) == [(D[0], "a", 1), (D[1], "a", 20), (D[1], "c", 21)]
    # A second identical rerun changes nothing, and days that never had rows get no folder.
    assert replace_days(fresh, path, D[1].isoformat(), "2024-03-31") == []
    assert sorted(p.name for p in (tmp_path / "t").glob("biz_date=*")) == [f"biz_date={d}" for d in D]
    assert _table(spark, path) == [(D[0], "a", 1), (D[1], "a", 20), (D[1], "c", 21)]


def test_run_log_appends_a_failure_row_and_raises(spark, tmp_path):
    log = str(tmp_path / "log")
    days = spark.createDataFrame([(D[0],), (D[1],)], "biz_date date")
    counts = spark.createDataFrame([(D[0], 3)], "biz_date date, row_count long")
    run_logged(spark, "job", log, lambda: run_audit(days, counts, "job"), day=D[0].isoformat())

    def broken():
        raise RuntimeError("feed missing")

    with pytest.raises(RuntimeError, match="feed missing"):
        run_logged(spark, "job", log, broken, day=D[1].isoformat())
    rows = sorted(spark.read.schema(TARGET_SCHEMAS["run_log"]).parquet(log).collect(), key=lambda r: (r.biz_date, r.ok))
    assert [(r.biz_date, r.ok, r.row_count) for r in rows] == [(D[0], True, 3), (D[1], False, None), (D[1], True, 0)]
    assert "feed missing" in [r.message for r in rows if not r.ok][0]

"""A stored ledger corrected for late events equals one run over all events."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG
from ledgerflow.plans import ledger as lg
from ledgerflow.plans.late_events import correct_late_events
from ledgerflow.sinks.tables import write_by_day
from ledgerflow.sources.tables import Tables

START, END = "2023-12-15", "2024-06-28"
CONFIG = DEFAULT_CONFIG.with_(first_ledger_day="2024-03-01")


def rows(ledger):
    return Counter(map(tuple, ledger.collect()))


def test_corrected_ledger_equals_one_run(spark, data_root, tmp_path):
    t = Tables(spark, f"{data_root}/sf0.01")
    late = (F.col("log_id") % 50 == 0) & (F.col("occur_time") > "20240410")
    path = f"{tmp_path}/ledger"
    write_by_day(lg.daily_ledger(t.replaced(trade_log=t.trade_log.where(~late)), START, END, CONFIG), path)
    stored = rows(lg.read_ledger(spark, path))
    whole = rows(lg.daily_ledger(t, START, END, CONFIG))
    assert stored != whole
    for _ in range(2):  # a second run changes nothing
        positions = correct_late_events(t, t.trade_log.where(late), path, START, END, CONFIG).collect()
        assert rows(lg.read_ledger(spark, path)) == whole
    # Few positions change, none before its first late event.
    first = {tuple(p)[:4]: p.first_day for p in positions}
    differ = {r[:5] for r in ((stored - whole) + (whole - stored))}
    assert differ and all(first[r[1:]] <= r[0] for r in differ)
    assert len(first) < len({r[1:5] for r in whole}) and min(r[0].isoformat() for r in whole) >= CONFIG.first_ledger_day


def test_nothing_late_and_nothing_before_the_first_day(spark, data_root, tmp_path):
    t = Tables(spark, f"{data_root}/sf0.01")
    assert correct_late_events(t, t.trade_log.limit(0), f"{tmp_path}/none", START, END, CONFIG).count() == 0
    assert lg.daily_ledger(t, "2023-12-01", "2024-01-31", CONFIG).count() == 0

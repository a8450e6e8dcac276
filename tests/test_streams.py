"""Streamed aggregates equal their batch form, across batch splits, late rows and a restart.

The trade log here is the smallest test-data table split into several files;
the files arrive in two waves, the second holding rows days late, and the
stream is stopped and restarted between the waves.
"""

from __future__ import annotations

import pytest

from ledgerflow.operators import events as ev
from ledgerflow.operators import transfers as tr
from ledgerflow.sources.tables import Tables
from ledgerflow.streaming.fills import run_fill_aggregates_stream
from ledgerflow.streaming.transfers import run_daily_transfers_stream


@pytest.fixture
def two_waves(spark, data_root, tmp_path):
    """A feed folder whose trade log arrives in two waves of files; returns (folder, add_second_wave)."""
    src = Tables(spark, f"{data_root}/sf0.001")
    base = tmp_path / "feeds"
    src.trading_calendar.write.parquet(str(base / "trading_calendar.parquet"))
    log = src.trade_log
    # Rows with the higher log ids arrived later than their event times.
    cut = log.approxQuantile("log_id", [0.7], 0.0)[0]
    first, late = log.filter(log.log_id <= cut), log.filter(log.log_id > cut)
    target = str(base / "trade_log.parquet")
    first.repartition(3).write.parquet(target)

    def second_wave():
        late.repartition(2).write.mode("append").parquet(target)

    return str(base), second_wave, src


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_streamed_daily_transfers_restart(spark, two_waves, tmp_path):
    base, second_wave, src = two_waves
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_daily_transfers_stream(spark, base, out, ckpt, files_per_batch=1)
    second_wave()
    got = run_daily_transfers_stream(spark, base, out, ckpt, files_per_batch=1)
    _same(got, tr.daily_transfers(src.trade_log))


def test_streamed_fill_aggregates_restart(spark, two_waves, tmp_path):
    base, second_wave, src = two_waves
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_fill_aggregates_stream(spark, base, out, ckpt, files_per_batch=1)
    second_wave()
    got = run_fill_aggregates_stream(spark, base, out, ckpt, files_per_batch=1)
    want = ev.aggregate_fills(ev.booked_rows(src.trade_log, src.trading_calendar)).select(*got.columns)
    _same(got, want)

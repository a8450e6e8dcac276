"""Corrections of a stored ledger for events that arrived after it was written.

Late events change their own positions only, from their booking day on.  Those
positions are folded again over the whole trade log, seeded from their stored
rows of the day before; all other stored rows are copied as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, LedgerConfig
from ledgerflow.functions import codes
from ledgerflow.functions.dates import lit_date
from ledgerflow.operators import events as ev
from ledgerflow.operators import valuation as val
from ledgerflow.operators.fold import KEY
from ledgerflow.plans import ledger as lg
from ledgerflow.session import scratch_dir
from ledgerflow.sinks.tables import replace_days
from ledgerflow.sources.small import broadcast_small
from ledgerflow.sources.tables import Tables


def late_positions(t: Tables, late: DataFrame, start: str, end: str, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Positions that the late trade-log rows book to within the ledger's period, with first day and number of rows.

    Rows that the ledger doesn't book, by account, code, type or day, don't count.
    """
    known = [broadcast_small(d.select(k).distinct()) for d, k in ((t.event_types, "event_code"), (t.security_types, "sec_type"))]
    booked = ev.booked_rows(late, t.trading_calendar, cfg).where(
        F.col("booking_date").between(lit_date(lg.first_day(start, cfg)), lit_date(end))
        & (codes.event_action(F.col("event_code")) != "none"))
    rows = booked.join(known[0], "event_code", "left_semi").join(known[1], "sec_type", "left_semi")
    keyed = ev.with_position_key(rows, ev.alias_map(t.etf_baskets), cfg)
    return keyed.groupBy("ledger_account", "exchange", "canonical_security", "sec_type").agg(
        F.min("booking_date").alias("first_day"), F.count(F.lit(1)).alias("late_rows"))


def _changed(t: Tables, late: DataFrame, positions: DataFrame, start: str, end: str, cfg: LedgerConfig) -> DataFrame:
    """(position key, first_day) to fold again: the late rows' own positions and those that get their basket cash."""
    volumes = val.basket_volumes(late, t.trading_calendar, t.event_types, cfg)
    basket = val.basket_cash(volumes, t.etf_baskets).where(
        F.col("booking_date").between(lit_date(lg.first_day(start, cfg)), lit_date(end)))
    own = positions.select("ledger_account", "exchange", "canonical_security", "sec_type", "first_day")
    both = own.toDF(*KEY, "first_day").unionByName(
        basket.select("account", "exchange", "fund", "sec_type", "booking_date").toDF(*KEY, "first_day"))
    return both.groupBy(*KEY).agg(F.min("first_day").alias("first_day"))


def correct_late_events(t: Tables, late: DataFrame, path: str, start: str, end: str,
                        cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bring the ledger stored by day at ``path`` up to date; return :func:`late_positions`.

    ``t`` holds the whole trade log, ``late`` its rows that the stored ledger
    lacks.  Run again after a stop, it gives the same table.
    """
    positions = late_positions(t, late, start, end, cfg).checkpoint()
    changed = _changed(t, late, positions, start, end, cfg).checkpoint()
    first = changed.agg(F.min("first_day")).first()[0]
    if first is None:
        return positions
    stored = lg.read_ledger(t.spark, path)
    before = lg.previous_trading_day(t, first.isoformat(), cfg)
    opening = lg.only_positions(stored.where(F.col("biz_date") == F.lit(before)), changed)
    fresh = lg.daily_ledger(t, first.isoformat(), end, cfg, opening=opening, positions=changed)
    marked = changed.select(*[F.col(k).alias(f"_{k}") for k in KEY])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEY])
    others = stored.where(F.col("biz_date") >= F.lit(first)).join(marked, same, "left_anti")
    staged = scratch_dir(t.spark, "ledger_corrected")
    others.unionByName(fresh).write.parquet(staged)
    replace_days(lg.read_ledger(t.spark, staged), path, first.isoformat(), end)
    return positions

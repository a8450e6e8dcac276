"""Runnable jobs: each takes a Spark session and the folder holding the feeds.

These are the entry points a scheduler calls.  Each reads the feeds it needs
with their declared schemas and returns the job's result as a DataFrame;
jobs that write tables write under the session's checkpoint folder and return
what they read back.  Default parameters describe the shipped examples;
deployments pass their own ``LedgerConfig`` and ranges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, LedgerConfig
from ledgerflow.functions import codes
from ledgerflow.functions.dates import lit_date, prefix_date
from ledgerflow.operators import events as ev
from ledgerflow.operators import legs, lots
from ledgerflow.operators import positions as pos
from ledgerflow.operators import reconcile as rec
from ledgerflow.operators import risk
from ledgerflow.operators import statement as stm
from ledgerflow.operators import transfers as tr
from ledgerflow.operators import unsettled
from ledgerflow.operators import valuation as val
from ledgerflow.plans import ledger as lg
from ledgerflow.session import apply_job_settings, scratch_dir
from ledgerflow.sinks import tables as sinks
from ledgerflow.sources import calendar as cal
from ledgerflow.sources.tables import TARGET_SCHEMAS, Tables

YEAR_START, YEAR_END = "2024-01-01", "2024-12-31"
LOAD_START, LOAD_END = "2024-06-01", "2025-02-28"
RERUN_START, RERUN_END = "2024-12-01", "2024-12-31"
# Earliest day a statement history is read from (the statement is day-level).
HISTORY_START = "1900-01-01"
LOADED_AT = "2025-03-01 18:00:00"
# First day of the risk report: from here on the shipped calendar has enough past days to replay.
RISK_START = "2024-04-01"


def _t(spark: SparkSession, base_dir: str) -> Tables:
    apply_job_settings(spark)
    return Tables(spark, base_dir)


# Cash transfers ----------------------------------------------------------

def daily_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed net deposits and withdrawals per account and calendar day."""
    return tr.daily_transfers(_t(spark, base_dir).trade_log)


def transfers_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time cumulative transfers per account as of each day with a transfer."""
    return tr.transfers_running_total(_t(spark, base_dir).trade_log)


def transfers_year_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-to-date cumulative transfers per account, restarting each 1 January."""
    return tr.transfers_year_to_date(_t(spark, base_dir).trade_log)


def unsettled_cash(spark: SparkSession, base_dir: str, quarantine: str | None = None,
                   cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cash each account still has to receive or pay at the end of each trading day.

    Rows without a valid event or settlement date go to a quarantine table
    (default: a fresh folder under the checkpoint folder).
    """
    t = _t(spark, base_dir)
    unsettled.undated(t.trade_log).write.mode("overwrite").parquet(quarantine or scratch_dir(spark, "undated_events"))
    return unsettled.unsettled_cash(t.trade_log, t.trading_calendar, cfg)


# Registry balances and positions -----------------------------------------

def restricted_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pledged, pledge-usable, unsaleable and sale-restricted sums per day, holder, security and market."""
    return pos.restricted_balances(_t(spark, base_dir).holdings)


def holdings_value_at_risk(spark: SparkSession, base_dir: str, start: str = RISK_START,
                           cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Market value and one-day value at risk of each holder per trading day from ``start`` on."""
    t = _t(spark, base_dir)
    return risk.value_at_risk(t.holdings, daily_quotes(spark, base_dir), t.trading_calendar, start, cfg=cfg)


def market_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw exchange codes of the position feeds and their market under each profile."""
    t = _t(spark, base_dir)
    return pos.market_codes(t.holdings, t.derivative_positions)


def asset_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Asset class of each registry security type under the spot and balances profiles."""
    return pos.asset_classes(_t(spark, base_dir).holdings)


def normalize_derivatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derivative snapshots in the common position shape."""
    return pos.normalize_derivatives(_t(spark, base_dir).derivative_positions)


def normalize_spot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spot holdings in the common position shape."""
    return pos.normalize_spot(_t(spark, base_dir).holdings)


def position_feed_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge keys delivered more than once by either position feed."""
    t = _t(spark, base_dir)
    return pos.position_feed_duplicates(t.holdings, t.derivative_positions)


def sync_positions(spark: SparkSession, base_dir: str, loaded_at: str = LOADED_AT,
                   cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge both snapshots into a fresh position table, write it and read it back."""
    t = _t(spark, base_dir)
    merged = pos.sync_positions(pos.empty_positions(spark), t.derivative_positions, t.holdings, loaded_at, cfg)
    path = scratch_dir(spark, "positions")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(TARGET_SCHEMAS["positions"]).parquet(path)


# Futures and options -------------------------------------------------------

def _valid_fills(t: Tables, quarantine: str | None = None) -> DataFrame:
    checked = lots.checked_fills(t.derivative_fills, t.derivative_contracts)
    if quarantine:
        bad = checked.filter(F.col("problem").isNotNull())
        bad.select(*t.derivative_fills.columns, "problem").write.mode("overwrite").parquet(quarantine)
    return checked.filter(F.col("problem").isNull())


def derivatives_pnl_fifo(spark: SparkSession, base_dir: str, quarantine: str | None = None,
                         cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily result of futures and options per holder and contract, closes matched to the oldest open lots.

    Fills that can't be booked go to a quarantine table with their problem
    (default: a fresh folder under the checkpoint folder).
    """
    t = _t(spark, base_dir)
    valid = _valid_fills(t, quarantine or scratch_dir(spark, "fill_quarantine"))
    days = cal.trading_days(t.trading_calendar, cfg.calendar_code)
    return lots.derivatives_pnl(valid, t.derivative_prices, days)


def derivative_position_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Futures and options positions that follow from the fills where they differ from the delivered snapshots."""
    t = _t(spark, base_dir)
    return lots.position_differences(_valid_fills(t), t.derivative_positions)


# Event booking ------------------------------------------------------------

def route_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account each trade-log row books to after splitting the pooled account."""
    return ev.route_accounts(_t(spark, base_dir).trade_log)


def scope_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade-log rows the ledger covers, with their ledger account."""
    return ev.scope_accounts(_t(spark, base_dir).trade_log)


def unrouted_pool_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled-account rows without a sub-account route."""
    return ev.unrouted_pool_events(_t(spark, base_dir).trade_log)


def canonical_security(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed fund code of every trade-log security."""
    t = _t(spark, base_dir)
    return ev.canonical_security(t.trade_log, t.etf_baskets)


def booking_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The business day each trade-log row books on, NULL when never booked."""
    t = _t(spark, base_dir)
    return ev.booking_dates(t.trade_log, t.trading_calendar)


def classify_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger action and sign of every event code in the trade log."""
    return ev.classify_events(_t(spark, base_dir).trade_log)


def enrich_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade-log rows with their event and security-type descriptions."""
    t = _t(spark, base_dir)
    return ev.enrich_events(t.trade_log, t.event_types, t.security_types)


def unknown_codes_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade-log rows whose event code or security type the dictionaries lack."""
    t = _t(spark, base_dir)
    return ev.unknown_codes_report(t.trade_log, t.event_types, t.security_types)


def _fills(t: Tables, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    return ev.aggregate_fills(ev.booked_rows(t.trade_log, t.trading_calendar, cfg))


def aggregate_fills(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-scope fills summed per booking day and raw codes, with the derived fee."""
    return _fills(_t(spark, base_dir))


def attach_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggregated events with the booking day's close, NULL where quotes are missing or conflict.

    Conflicting quote keys go to a quarantine table, as in :func:`daily_quotes`.
    """
    t = _t(spark, base_dir)
    return ev.attach_close(_fills(t), daily_quotes(spark, base_dir)).select(*ev.GROUP_KEYS, "close_price")


def value_in_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggregated events with in-kind moves valued at the close."""
    t = _t(spark, base_dir)
    priced = ev.attach_close(_fills(t), daily_quotes(spark, base_dir))
    return ev.value_in_kind(priced).select(*ev.GROUP_KEYS, "amount")


def _keyed_fills(t: Tables) -> DataFrame:
    return ev.with_position_key(_fills(t), ev.alias_map(t.etf_baskets))


def sequence_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order of each position's events within a day: by event code, then raw code."""
    return ev.sequence_events(_keyed_fills(_t(spark, base_dir))).select(
        *ev.POSITION_KEY, "event_code", "security", "seq"
    )


def share_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net shares moved per position and day by transfers, bonus shares, splits and merges."""
    return legs.share_movements(_keyed_fills(_t(spark, base_dir)))


def etf_cash_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed substitution, true-up and settled cash difference per position and day."""
    return legs.etf_cash_legs(_keyed_fills(_t(spark, base_dir)))


def dividend_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dividend and interest income per position and day."""
    return legs.dividend_income(_keyed_fills(_t(spark, base_dir)))


def custody_fees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Custody fees per position and day, as positive amounts."""
    return legs.custody_fees(_keyed_fills(_t(spark, base_dir)))


def trade_log_scan(spark: SparkSession, base_dir: str, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Typed trade-log rows of a date range, written by day; unreadable times go to a quarantine."""
    t = _t(spark, base_dir)
    typed = t.trade_log.withColumn("biz_date", prefix_date("occur_time")).withColumn(
        "settle_date", prefix_date("settle_time")
    )
    out_dir = scratch_dir(spark, "trade_log_scan")
    typed.filter(F.col("biz_date").isNull()).select("log_id", "occur_time").write.mode("overwrite").parquet(
        f"{out_dir}/quarantine"
    )
    rows = lg.rows_of_days(typed, start, end).filter(F.col("biz_date").between(lit_date(start), lit_date(end))).select(
        "log_id", "biz_date", "settle_date", "account", "event_code", "exchange", "security", "sec_type", "qty",
        "gross", "net",
    )
    sinks.write_by_day(rows, f"{out_dir}/rows", cluster=True)
    back = spark.read.schema(rows.schema).parquet(f"{out_dir}/rows")
    return back.select(*rows.columns)


# Quotes and validation ---------------------------------------------------

def daily_quotes(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """One close per day and key; keys with conflicting prices go to a quarantine table, not the output.

    The quarantine table (default: a fresh folder under the checkpoint
    folder) lists each conflicting key with its lowest price and row count.
    """
    t = _t(spark, base_dir)
    path = quarantine or scratch_dir(spark, "quote_quarantine")
    ev.quote_conflicts(t.quotes).write.mode("overwrite").parquet(path)
    return ev.daily_quotes(t.quotes, on_conflict="quarantine")


def duplicate_quote_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote keys delivered more than once, with their number of distinct prices."""
    return ev.duplicate_quote_keys(_t(spark, base_dir).quotes)


def events_on_closed_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade-log rows dated on days the exchange does not trade."""
    t = _t(spark, base_dir)
    return ev.events_on_closed_days(t.trade_log, t.trading_calendar)


def events_missing_quote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event keys on trading days with no closing price."""
    t = _t(spark, base_dir)
    return ev.events_missing_quote(t.trade_log, t.quotes, t.trading_calendar)


def trading_day_index(spark: SparkSession, base_dir: str, start: str = YEAR_START, end: str = YEAR_END,
                      cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trading days of the range with their index and neighbours."""
    return cal.trading_day_index(_t(spark, base_dir).trading_calendar, cfg.calendar_code, start, end)


# Statement and financing -------------------------------------------------

def classify_statement_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statement cash lines tagged with the P&L buckets they count in."""
    return stm.classify_statement_lines(_t(spark, base_dir).stmt_cash)


def statement_cash_pivot(spark: SparkSession, base_dir: str, start: str = YEAR_START,
                         end: str = YEAR_END) -> DataFrame:
    """Six daily cash buckets of the statement account."""
    return stm.statement_cash_pivot(_t(spark, base_dir).stmt_cash, start, end)


def statement_positions(spark: SparkSession, base_dir: str, start: str = YEAR_START,
                        end: str = YEAR_END) -> DataFrame:
    """Daily holdings totals of the statement account."""
    return stm.statement_positions(_t(spark, base_dir).stmt_positions, start, end)


def _statement_daily(t: Tables, start: str, end: str) -> DataFrame:
    return stm.statement_daily(stm.statement_positions(t.stmt_positions, start, end),
                               stm.statement_cash_pivot(t.stmt_cash, start, end))


def statement_daily(spark: SparkSession, base_dir: str, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Statement holdings totals and cash buckets aligned by day."""
    return _statement_daily(_t(spark, base_dir), start, end)


def statement_pnl(spark: SparkSession, base_dir: str, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Daily P&L of the statement."""
    return stm.statement_pnl(_statement_daily(_t(spark, base_dir), start, end))


def financing_pnl(spark: SparkSession, base_dir: str, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Daily financing-book P&L on days with a non-zero year-to-date result."""
    return stm.financing_pnl(_t(spark, base_dir).financing, start, end)


# Fund baskets and valuation ------------------------------------------------

def basket_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main-account subscriptions and redemptions per fund, trade day and booking day."""
    t = _t(spark, base_dir)
    return val.basket_volumes(t.trade_log, t.trading_calendar, t.event_types)


def basket_cash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basket-implied cash difference per booking day and listed fund."""
    t = _t(spark, base_dir)
    return val.basket_cash(val.basket_volumes(t.trade_log, t.trading_calendar, t.event_types), t.etf_baskets)


def cash_difference_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cash difference the ledger takes from the published basket against the amount settled later."""
    t = _t(spark, base_dir)
    expected = val.basket_cash(val.basket_volumes(t.trade_log, t.trading_calendar, t.event_types), t.etf_baskets)
    return val.cash_difference_check(expected, _fills(t), ev.alias_map(t.etf_baskets))


def distinct_fair_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct valuation prices of the valuation account's active view."""
    return val.distinct_fair_prices(_t(spark, base_dir).fair_prices)


def fair_price_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valuation keys with more than one price."""
    return val.fair_price_conflicts(val.distinct_fair_prices(_t(spark, base_dir).fair_prices))


# The ledger ----------------------------------------------------------------

def _span(t: Tables) -> tuple[str, str]:
    return lg.calendar_span(t)


def _range(t: Tables, start: str | None, end: str | None) -> tuple[str, str]:
    """The given range, with missing ends taken from the trading calendar's span."""
    if start is not None and end is not None:
        return start, end
    first, last = _span(t)
    return start or first, end or last


def daily_ledger(spark: SparkSession, base_dir: str, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """The daily position ledger over every trading day of the calendar."""
    t = _t(spark, base_dir)
    start, end = _span(t)
    return lg.daily_ledger(t, start, end, cfg)


def ledger_by_year(spark: SparkSession, base_dir: str, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """The daily ledger over the whole calendar, run and written one calendar year at a time."""
    t = _t(spark, base_dir)
    start, end = _span(t)
    path = scratch_dir(spark, "ledger_by_year")
    return lg.daily_ledger_in_ranges(t, lg.year_ranges(start, end), path, cfg)


def daily_ledger_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily ledger with the opt-in corrections."""
    return daily_ledger(spark, base_dir, DEFAULT_CONFIG.with_(semantics="corrected"))


def ledger_event_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger's ordered daily event input per position key."""
    t = _t(spark, base_dir)
    start, end = _span(t)
    return lg.ledger_event_feed(t, start, end)


POSITION_COLUMNS = ["biz_date", "account", "exchange", "security", "sec_type"]


def _restricted_ledger(spark, base_dir, event_codes, columns) -> DataFrame:
    t = _t(spark, base_dir)
    start, end = _span(t)
    return lg.daily_ledger(t, start, end, event_codes=event_codes, with_overlay=False).select(*POSITION_COLUMNS, *columns)


def book_acquisitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions built from buys, allotments and in-kind receipts alone."""
    return _restricted_ledger(spark, base_dir, codes.ACQUIRE_CODES,
                              ["qty", "cost", "close_price", "market_value", "in_kind", "fee"])


def book_disposals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions after acquisitions and disposals at average cost, with realized results."""
    return _restricted_ledger(spark, base_dir, (*codes.ACQUIRE_CODES, *codes.DISPOSE_CODES),
                              ["qty", "cost", "close_price", "market_value", "realized", "in_kind", "fee"])


def book_exercises(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions after acquisitions, disposals and option exercises."""
    return _restricted_ledger(
        spark, base_dir,
        (*codes.ACQUIRE_CODES, *codes.DISPOSE_CODES, codes.EXERCISE_RECEIVE, codes.EXERCISE_DELIVER),
        ["qty", "cost", "close_price", "market_value", "realized", "anomaly"],
    )


def daily_fees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total fee per position and day."""
    return daily_ledger(spark, base_dir).filter(F.col("fee").isNotNull()).select(*POSITION_COLUMNS, "fee")


def carry_forward(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each non-zero position carried to the next trading day at that day's close."""
    t = _t(spark, base_dir)
    start, end = _span(t)
    ledger = lg.daily_ledger(t, start, end)
    return rec.carry_forward(ledger, lg.carry_quotes(t.quotes, ev.alias_map(t.etf_baskets)), t.trading_calendar)


def fair_value_overlay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valuation prices overlaid on the close-marked ledger."""
    t = _t(spark, base_dir)
    start, end = _span(t)
    marked = lg.daily_ledger(t, start, end, with_overlay=False)
    prices = val.overlay_prices(val.distinct_fair_prices(t.fair_prices))
    return rec.fair_value_overlay(marked, prices)


def unrealized_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of market value less cost per position from the previous trading day."""
    return daily_ledger(spark, base_dir).select(
        *POSITION_COLUMNS, "market_value", "cost", "unrealized_change"
    )


def daily_pnl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily position P&L with its components."""
    return daily_ledger(spark, base_dir).select(
        *POSITION_COLUMNS, "realized", "cash_diff_basket", "cash_refund", "fee", "cash_subst", "in_kind",
        "dividend", "unrealized_change", "pnl",
    )


def ledger_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily ledger totals with the composite measures."""
    return rec.ledger_daily_totals(daily_ledger(spark, base_dir))


def add_financing(spark: SparkSession, base_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Ledger P&L per day plus financing P&L, added once per ledger row (whole calendar by default)."""
    t = _t(spark, base_dir)
    start, end = _range(t, start, end)
    ledger = lg.daily_ledger(t, start, end)
    return rec.add_financing(ledger, stm.financing_pnl(t.financing, start, end))


def pnl_reconciliation(spark: SparkSession, base_dir: str, start: str | None = None,
                       end: str | None = None) -> DataFrame:
    """Ledger plus financing P&L against the statement: five measures, both sides and differences.

    The range defaults to the whole trading calendar.
    """
    t = _t(spark, base_dir)
    start, end = _range(t, start, end)
    ledger = lg.daily_ledger(t, start, end)
    fin = stm.financing_pnl(t.financing, start, end)
    statement = stm.statement_pnl(_statement_daily(t, start, end))
    return rec.pnl_reconciliation(ledger, fin, statement)


def pnl_reconciliation_corrected(spark: SparkSession, base_dir: str, start: str | None = None,
                                 end: str | None = None) -> DataFrame:
    """The P&L reconciliation with the opt-in corrections on both sides.

    The ledger runs with the corrected booking rules; financing P&L is added
    once per day with a missing day as 0; the statement counts a missing side
    as 0, carries its last known market value, and measures the first day's
    change against the statement day before the range.
    """
    t = _t(spark, base_dir)
    start, end = _range(t, start, end)
    cfg = DEFAULT_CONFIG.with_(semantics="corrected")
    ledger = lg.daily_ledger(t, start, end, cfg)
    fin = stm.financing_pnl(t.financing, start, end)
    history = _statement_daily(t, HISTORY_START, end)
    statement = stm.statement_pnl(history, corrected=True, start=start)
    return rec.pnl_reconciliation(ledger, fin, statement, corrected=True)


def balance_reconciliation(spark: SparkSession, base_dir: str, start: str | None = None,
                           end: str | None = None) -> DataFrame:
    """Daily ledger totals less the statement's, on ledger days (whole calendar by default)."""
    t = _t(spark, base_dir)
    start, end = _range(t, start, end)
    ledger = lg.daily_ledger(t, start, end)
    return rec.balance_reconciliation(ledger, _statement_daily(t, start, end))


def position_reconciliation(spark: SparkSession, base_dir: str, start: str | None = None,
                            end: str | None = None) -> DataFrame:
    """Main-account ledger holdings against the statement's, per day and security (whole calendar by default)."""
    t = _t(spark, base_dir)
    start, end = _range(t, start, end)
    return rec.position_reconciliation(lg.daily_ledger(t, start, end), t.stmt_positions, start, end)


def ledger_restart_from_snapshot(spark: SparkSession, base_dir: str, stop_after: str = "2024-06-28") -> DataFrame:
    """The ledger run in two legs, the second seeded from the first leg's last day."""
    t = _t(spark, base_dir)
    start, end = _span(t)
    first = lg.daily_ledger(t, start, stop_after)
    staged = scratch_dir(spark, "ledger_first_leg")
    sinks.write_by_day(first, staged, cluster=True)
    first_back = lg.read_ledger(spark, staged)
    last_day = first_back.agg(F.max("biz_date")).first()[0] or dt.date.fromisoformat(stop_after)
    resume = (last_day + dt.timedelta(days=1)).isoformat()
    opening = first_back.filter(F.col("biz_date") == F.lit(last_day))
    second = lg.daily_ledger(t, resume, end, opening=opening)
    return first_back.unionByName(second.select(*lg.LEDGER_COLUMNS))


def ledger_rerun_days(spark: SparkSession, base_dir: str, rerun_from: str = RERUN_START) -> DataFrame:
    """Write the ledger by day, rerun it from ``rerun_from`` on, and read the table back."""
    t = _t(spark, base_dir)
    start, end = _span(t)
    path = scratch_dir(spark, "ledger")
    sinks.write_by_day(lg.daily_ledger(t, start, end), path, cluster=True)
    lg.rerun_days(t, path, rerun_from, end)
    return lg.read_ledger(spark, path)


def ledger_positions_report(spark: SparkSession, base_dir: str, report_date: str | None = None) -> DataFrame:
    """Positions held at the end of a day (the ledger's last by default), read from the written ledger table.

    The average cost is per share; the unrealized result is market value less cost.
    """
    t = _t(spark, base_dir)
    start, end = _span(t)
    path = scratch_dir(spark, "ledger")
    sinks.write_by_day(lg.daily_ledger(t, start, end), path, cluster=True)
    written = lg.read_ledger(spark, path)
    day = F.to_date(F.lit(report_date)) if report_date else F.lit(written.agg(F.max("biz_date")).first()[0])
    return written.filter((F.col("biz_date") == day) & (F.col("qty") != 0)).select(
        *POSITION_COLUMNS, "qty", "cost", F.try_divide("cost", "qty").alias("average_cost"), "market_value",
        (F.col("market_value") - F.col("cost")).alias("unrealized"),
    )


def ledger_run_audit(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Run log of the ledger job: one row per trading day with the ledger rows written that day.

    The ledger is written by day to ``table`` (default: a fresh folder under
    the checkpoint folder) and the counts are read from what was written, so
    the log reports rows that reached storage.
    """
    t = _t(spark, base_dir)
    start, end = _span(t)
    log_path = scratch_dir(spark, "run_log")
    table = table or scratch_dir(spark, "ledger")

    def body():
        sinks.write_by_day(lg.daily_ledger(t, start, end), table, cluster=True)
        written = lg.read_ledger(spark, table)
        days = cal.trading_day_index(t.trading_calendar, DEFAULT_CONFIG.calendar_code, start, end)
        counts = written.groupBy("biz_date").agg(F.count(F.lit(1)).alias("row_count"))
        return sinks.run_audit(days, counts, "daily_ledger")

    sinks.run_logged(spark, "daily_ledger", log_path, body, day=start)
    return spark.read.schema(TARGET_SCHEMAS["run_log"]).parquet(log_path)


# Streams -------------------------------------------------------------------

def streamed_daily_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily transfers maintained from the trade log read as a stream."""
    from ledgerflow.streaming.transfers import run_daily_transfers_stream

    return run_daily_transfers_stream(spark, base_dir)


def streamed_fill_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger's aggregated fills maintained from the trade log read as a stream."""
    from ledgerflow.streaming.fills import run_fill_aggregates_stream

    return run_fill_aggregates_stream(spark, base_dir)



TRADE_LOG_SCAN_SQL = """
SELECT log_id,
       CASE WHEN regexp_full_match(substr(occur_time, 1, 8), '[0-9]{8}')
            THEN try_strptime(substr(occur_time, 1, 8), '%Y%m%d')::DATE END AS biz_date,
       CASE WHEN regexp_full_match(substr(settle_time, 1, 8), '[0-9]{8}')
            THEN try_strptime(substr(settle_time, 1, 8), '%Y%m%d')::DATE END AS settle_date,
       account, event_code, exchange, security, sec_type, qty, gross, net
FROM trade_log
WHERE biz_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

"""The daily position ledger over a range of trading days, as one plan.

Steps (all lazy; the range is one DataFrame plan, not a loop over days):

1. scope, book and aggregate trade-log fills (one shuffle of the trade log,
   with a map-side partial aggregate);
2. describe, price at the booking day's close, value in-kind moves, route and
   canonicalise codes (broadcast joins to dictionaries and the calendar, and
   a join to the day's quotes);
3. build each position key's step array: one opening step per trading day
   from the key's first appearance (with the day's close and valuation
   price), the day's events, and the day's basket cash;
4. fold every key's steps (one shuffle on the position key) and explode the
   daily rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, LedgerConfig
from ledgerflow.functions import codes
from ledgerflow.operators import events as ev
from ledgerflow.operators import fold
from ledgerflow.operators import valuation as val
from ledgerflow.sources.days import day_table, index_to_date
from ledgerflow.session import ensure_checkpoint_dir
from ledgerflow.sinks.tables import clustered_by_day
from ledgerflow.sources.tables import TARGET_SCHEMAS, Tables
from ledgerflow.sources.small import broadcast_small

LEDGER_COLUMNS = TARGET_SCHEMAS["ledger"].fieldNames()


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """A written ledger table, which may have no rows yet."""
    return spark.read.schema(TARGET_SCHEMAS["ledger"]).parquet(path).select(*LEDGER_COLUMNS)


def first_day(start: str, cfg: LedgerConfig) -> str:
    """``start``, or the configured first day of the ledger if that is later."""
    return max(start, cfg.first_ledger_day or start)


def only_positions(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Rows whose position key is in ``positions``; NULL key parts are equal."""
    wanted = positions.select(*[F.col(k).alias(f"_{k}") for k in fold.KEY])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in fold.KEY])
    return rows.join(wanted, same, "left_semi")


def _yyyymmdd(day: str, shift: int = 0) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=shift)).strftime("%Y%m%d")


def earliest_source_day(t: Tables, start: str, cfg: LedgerConfig = DEFAULT_CONFIG) -> str:
    """The first day whose events can still book on ``start`` or later.

    Cash differences book the configured number of trading days late, counted
    on the calendar, so a closure of any length before ``start`` is covered.
    One more trading day covers events moved off closed days.
    """
    lag = max((days for _, days in cfg.cash_diff_lag), default=0) + 1
    before = t.trading_calendar.filter(
        (F.col("cal_code") == cfg.calendar_code) & F.col("is_trading") & (F.col("cal_date") < F.to_date(F.lit(start)))
    ).select("cal_date").distinct().orderBy(F.desc("cal_date")).limit(lag)
    day = before.agg(F.min("cal_date")).first()[0]
    return day.isoformat() if day else start


def scan_window(trades: DataFrame, since: str, end: str) -> DataFrame:
    """Rows that can book inside ``[start, end]``, as string-range filters parquet can push down.

    ``since`` is :func:`earliest_source_day` of ``start``.  Refunds may
    book on a settlement date whose lag has no bound, so they are selected by
    settlement time as well, from the same day on: one settled on a closed day
    before ``start`` may move into the range.
    """
    lo, hi = _yyyymmdd(since), _yyyymmdd(end, 1)
    occur, settle = F.col("occur_time"), F.col("settle_time")
    return trades.filter(
        ((occur >= lo) & (occur < hi))
        | (F.col("event_code").isin(*codes.REFUND_CODES) & (settle >= lo) & (settle < hi))
    )


def rows_of_days(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Rows that occurred on the days in ``[start, end]``, as a string-range filter the scan pushes down."""
    return rows.filter((F.col("occur_time") >= _yyyymmdd(start)) & (F.col("occur_time") < _yyyymmdd(end, 1)))


def range_fair_prices(prices: DataFrame, start: str, end: str) -> DataFrame:
    """Valuation rows of the days in ``[start, end]`` (``hold_date`` is ``yyyyMMdd`` text)."""
    return prices.filter((F.col("hold_date") >= _yyyymmdd(start)) & (F.col("hold_date") < _yyyymmdd(end, 1)))


def booked_fills(t: Tables, start: str, end: str, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """In-scope fills aggregated per booking day and raw codes, from the lookback before ``start`` to ``end``.

    The days before ``start`` feed the basket cash of the range's first days;
    the events keep only the range.  One scan and one map-side-combined
    aggregation serve both.
    """
    since = earliest_source_day(t, start, cfg)
    trades = scan_window(t.trade_log, since, end)
    booked = ev.booked_rows(trades, t.trading_calendar, cfg).filter(
        F.col("booking_date").between(F.to_date(F.lit(since)), F.to_date(F.lit(end)))
    )
    return ev.aggregate_fills(booked)


def ledger_event_feed(t: Tables, start: str, end: str, cfg: LedgerConfig = DEFAULT_CONFIG,
                      on_quote_conflict: str = "quarantine", fills: DataFrame | None = None) -> DataFrame:
    """The ledger's daily event input, one row per position key, day, code and raw code.

    Each event has its description, what it does to the position (``action``)
    and the direction it moves the quantity (``sign``).
    ``fills`` are the booked fills of :func:`booked_fills` when the caller
    already has them.
    """
    fills = booked_fills(t, start, end, cfg) if fills is None else fills
    fills = fills.filter(F.col("booking_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    et = broadcast_small(t.event_types).dropDuplicates(["event_code"])
    st = broadcast_small(t.security_types).dropDuplicates(["sec_type"])
    described = fills.join(et, "event_code", "inner").join(st, "sec_type", "inner")
    priced = ev.attach_close(described, ev.daily_quotes(rows_of_days(t.quotes, start, end), on_quote_conflict))
    valued = ev.value_in_kind(priced)
    keyed = ev.with_position_key(valued, ev.alias_map(t.etf_baskets), cfg)
    seq = ev.sequence_events(keyed)
    return seq.select(
        *ev.POSITION_KEY, "event_code", "description", codes.event_action(F.col("event_code")).alias("action"),
        codes.event_sign(F.col("event_code")).alias("sign"), "security", "seq", "sec_type_name", "qty", "amount", "fee",
        "net", "close_price",
    )


def carry_quotes(quotes: DataFrame, aliases: DataFrame, on_conflict: str = "quarantine") -> DataFrame:
    """One daily close per listed code.

    A listed code's own quote wins over those of its temporary codes, of which
    the lowest code's is taken.  A key with conflicting prices keeps its row, with
    a NULL close: the position is carried without a mark instead of dropped.
    """
    if on_conflict == "raise":
        q = ev.daily_quotes(quotes, on_conflict)
    else:
        q = ev.daily_quotes_checked(quotes).withColumn(
            "close_price", F.when(F.col("n_prices") <= 1, F.col("close_price")))
    q = ev.with_canonical(q, aliases, "security", "listed")
    key = ["biz_date", "exchange", "listed", "sec_type"]
    own = q.filter(F.col("listed") == F.col("security")).select(*key, "close_price")
    via_alias = (
        q.filter(F.col("listed") != F.col("security")).join(own.select(*key), key, "left_anti")
        .groupBy(*key).agg(F.min(F.struct("security", "close_price")).alias("lowest"))
        .select(*key, "lowest.close_price")
    )
    return own.unionByName(via_alias).select(
        "biz_date", "exchange", F.col("listed").alias("security"), "sec_type", "close_price"
    )


def range_indexes(t: Tables, start: str, end: str, cfg: LedgerConfig = DEFAULT_CONFIG):
    """Indexes of the first and last trading day in ``[start, end]`` (one aggregate row)."""
    if start > end:
        raise ValueError(f"reversed date range {start} > {end}")
    days = day_table(t.trading_calendar, cfg.calendar_code).filter(
        F.col("is_trading") & F.col("cal_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    )
    row = days.agg(F.min("day_index").cast("int"), F.max("day_index").cast("int")).first()
    return F.lit(row[0]).cast("int"), F.lit(row[1]).cast("int")


def build_steps(t: Tables, start: str, end: str, cfg: LedgerConfig = DEFAULT_CONFIG,
                opening: DataFrame | None = None, on_quote_conflict: str = "quarantine",
                event_codes: tuple[str, ...] | None = None, with_overlay: bool = True,
                positions: DataFrame | None = None) -> DataFrame:
    days = day_table(t.trading_calendar, cfg.calendar_code)
    idx = index_to_date(days)
    by_date = idx.select(F.col("biz_date").alias("_day"), F.col("day_index").cast("int").alias("d"))
    lo, hi = range_indexes(t, start, end, cfg)

    ensure_checkpoint_dir(t.spark)
    # One scan and one aggregation of the trade log serve both the events and
    # the basket cash.  The aggregated fills (one row per booking day and raw
    # codes) are written to the checkpoint folder, so neither branch, nor a
    # retry after a lost executor, reads the trade log again.
    fills = booked_fills(t, start, end, cfg).checkpoint()
    feed = ledger_event_feed(t, start, end, cfg, on_quote_conflict, fills=fills)
    if event_codes is not None:
        feed = feed.filter(F.col("event_code").isin(*event_codes))
    events = feed.join(by_date, feed["booking_date"] == by_date["_day"], "inner").select(
        F.col("ledger_account").alias("account"), "exchange", F.col("canonical_security").alias("security"),
        "sec_type", "d", F.lit(fold.EVENT).alias("kind"), F.col("event_code").alias("code"),
        F.col("security").alias("raw"), F.col("qty").alias("q"), F.col("amount").alias("a"),
        F.col("fee").alias("f"), F.col("net").alias("n"), F.col("close_price").alias("p"),
        F.col("sec_type_name").alias("name"),
    )

    volumes = val.basket_volumes_from_fills(fills, t.trading_calendar, t.event_types, cfg)
    basket = val.basket_cash(volumes, t.etf_baskets)
    basket = basket.join(by_date, basket["booking_date"] == by_date["_day"], "inner").filter(
        F.col("d").between(lo, hi)
    ).select(
        "account", "exchange", F.col("fund").alias("security"), "sec_type", "d",
        F.lit(fold.BASKET).alias("kind"), F.col("cash_diff_basket").alias("basket"),
    )

    parts = [events] if event_codes is not None else [events, basket]
    if opening is not None:
        snap = opening.join(by_date, opening["biz_date"] == by_date["_day"], "inner").select(
            "account", "exchange", "security", "sec_type", "d", F.lit(fold.SNAPSHOT).alias("kind"),
            F.col("sec_type_name").alias("name"), F.col("qty").alias("s_qty"), F.col("cost").alias("s_cost"),
            F.col("market_value").alias("s_mv"), F.col("close_price").alias("s_close"),
        )
        parts.append(snap)

    # The known steps are written once: the first-day lookup below and the
    # fold both read them instead of planning the event pipeline twice.
    known = _as_steps(parts)
    known = (known if positions is None else only_positions(known, positions)).checkpoint()

    # Opening steps: every trading day from the key's first step to the end of
    # the range.  A snapshot row with zero quantity can never be carried, so
    # it does not start them; it stays in the array for the day-over-day change.
    starts = known.filter((F.col("kind") != fold.SNAPSHOT) | F.coalesce(F.col("s_qty") != 0, F.lit(False)))
    firsts = starts.groupBy(*fold.KEY).agg(F.min("d").alias("first_d"))
    opens = firsts.select(
        *fold.KEY, F.explode(F.sequence(F.greatest(F.col("first_d"), lo), hi)).alias("d")
    )
    opens = opens.join(idx.select(F.col("day_index").cast("int").alias("d"), F.col("biz_date").alias("_day")), "d")
    cq = carry_quotes(rows_of_days(t.quotes, start, end), ev.alias_map(t.etf_baskets), on_quote_conflict).select(
        F.col("biz_date").alias("_day"), "exchange", "security", "sec_type", F.col("close_price").alias("p"),
        F.lit(True).alias("has_quote"),
    )
    fp = val.overlay_prices(val.distinct_fair_prices(range_fair_prices(t.fair_prices, start, end), cfg)).select(
        F.col("biz_date").alias("_day"), "exchange", "security", F.col("fair_price_raw").alias("fp"),
        F.lit(True).alias("has_fp"),
    )
    opens = opens.join(cq, ["_day", "exchange", "security", "sec_type"], "left")
    if with_overlay:
        opens = opens.join(fp, ["_day", "exchange", "security"], "left")
    else:
        opens = opens.withColumn("fp", F.lit(None)).withColumn("has_fp", F.lit(False))
    opens = (
        opens.select(*fold.KEY, "d", F.lit(fold.OPEN).alias("kind"), "p", "has_quote", "fp", "has_fp")
    )
    return known.unionByName(_as_steps([opens]))


def _as_steps(parts: list[DataFrame]) -> DataFrame:
    """The union of step parts, each with every step field (NULL where a part has none)."""
    steps = None
    for p in parts:
        full = p.select(*fold.KEY, *[
            (F.col(n) if n in p.columns else F.lit(None)).cast(dtype).alias(n) for n, dtype in fold.STEP_FIELDS
        ])
        steps = full if steps is None else steps.unionByName(full)
    return steps


def daily_ledger(t: Tables, start: str, end: str, cfg: LedgerConfig = DEFAULT_CONFIG,
                 opening: DataFrame | None = None, on_quote_conflict: str = "quarantine",
                 event_codes: tuple[str, ...] | None = None, with_overlay: bool = True,
                 positions: DataFrame | None = None) -> DataFrame:
    """Daily ledger rows per account, exchange, security and type for trading days in ``[start, end]``.

    ``opening`` holds the ledger rows of the trading day before ``start``
    (all of them, zero quantities included) when resuming a ledger.
    ``event_codes`` restricts the fold to some event codes (and leaves out
    basket cash); ``with_overlay=False`` keeps the close-based marks.
    ``positions`` restricts it to some position keys.  Before the configured
    first day there are no rows, and on it the ledger starts empty.
    """
    if first_day(start, cfg) > start:
        start, opening = first_day(start, cfg), None
        if start > end:
            return t.spark.createDataFrame([], TARGET_SCHEMAS["ledger"])
    days = day_table(t.trading_calendar, cfg.calendar_code)
    idx = index_to_date(days).select(F.col("day_index").cast("int").alias("d"), "biz_date")
    steps = build_steps(t, start, end, cfg, opening, on_quote_conflict, event_codes, with_overlay, positions)
    rows = fold.finish_days(fold.fold_positions(steps, cfg)).join(idx, "d", "inner")
    return rows.select(
        "biz_date", "account", "exchange", "security", "sec_type",
        F.col("name").alias("sec_type_name"), F.col("close").alias("close_price"),
        F.col("fair").alias("fair_price"), "qty", "cost", F.col("mv").alias("market_value"), "realized", "fee",
        "in_kind", "cash_subst", "cash_refund", "cash_diff_settled", "cash_diff_basket", "dividend",
        F.col("dfv").alias("unrealized_change"), "pnl", F.coalesce("anomaly", F.lit(False)).alias("anomaly"),
    )


def calendar_span(t: Tables, cfg: LedgerConfig = DEFAULT_CONFIG) -> tuple[str, str]:
    """First and last trading day of the calendar (a one-row aggregate)."""
    r = (
        t.trading_calendar.filter((F.col("cal_code") == cfg.calendar_code) & F.col("is_trading"))
        .agg(F.min("cal_date"), F.max("cal_date"))
        .first()
    )
    return r[0].isoformat(), r[1].isoformat()


def previous_trading_day(t: Tables, day: str, cfg: LedgerConfig = DEFAULT_CONFIG):
    """The last trading day strictly before ``day`` (one aggregate row), or None."""
    return (
        t.trading_calendar.filter(
            (F.col("cal_code") == cfg.calendar_code) & F.col("is_trading") & (F.col("cal_date") < F.to_date(F.lit(day)))
        )
        .agg(F.max("cal_date"))
        .first()[0]
    )


def rerun_days(t: Tables, path: str, start: str, end: str, cfg: LedgerConfig = DEFAULT_CONFIG) -> list[str]:
    """Recompute the ledger table at ``path`` from ``start`` to ``end`` and replace those days.

    The rerun is seeded from the table's own rows of the trading day before
    ``start``, so every later day is recomputed consistently.  Days of the
    range that end up without rows are cleared; other days are untouched.
    The recomputed days are staged under the checkpoint folder first, because
    the table being replaced is also read.
    """
    from ledgerflow.session import scratch_dir
    from ledgerflow.sinks.tables import replace_days

    spark = t.spark
    table = read_ledger(spark, path)
    before = previous_trading_day(t, start, cfg)
    opening = table.filter(F.col("biz_date") == F.lit(before)) if before is not None else None
    fresh = daily_ledger(t, start, end, cfg, opening=opening)
    staged = scratch_dir(spark, "ledger_rerun")
    fresh.write.mode("overwrite").parquet(staged)
    return replace_days(read_ledger(spark, staged), path, start, end)


def period_ranges(start: str, end: str, months: int = 12) -> list[tuple[str, str]]:
    """``[start, end]`` cut into calendar periods of ``months`` months (12: years, 3: quarters).

    Periods are aligned to 1 January, so quarters are calendar quarters.
    """
    if start > end:
        raise ValueError(f"reversed date range {start} > {end}")
    if months < 1 or 12 % months:
        raise ValueError(f"months must divide 12, got {months}")
    a, b = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    out = []
    while a <= b:
        first_month = (a.month - 1) // months * months + 1
        nxt = first_month + months
        following = dt.date(a.year + 1, 1, 1) if nxt > 12 else dt.date(a.year, nxt, 1)
        last = min(following - dt.timedelta(days=1), b)
        out.append((a.isoformat(), last.isoformat()))
        a = following
    return out


def year_ranges(start: str, end: str) -> list[tuple[str, str]]:
    """``[start, end]`` cut at each 1 January into calendar-year ranges."""
    return period_ranges(start, end, 12)


def daily_ledger_in_ranges(t: Tables, ranges: list[tuple[str, str]], path: str,
                           cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ledger over consecutive ranges, written by day to ``path`` one range at a time.

    Each range after the first is seeded from the rows already written for
    the trading day before it, so the table equals one run over the union.
    Running a long history a year (or a quarter, see :func:`period_ranges`)
    at a time bounds each position's step array by one period of days, keeps
    positions closed in earlier periods out of later ones, and the written
    table cuts the lineage between ranges: a lost executor recomputes at most
    the range in flight.
    """
    spark = t.spark
    for i, (start, end) in enumerate(ranges):
        opening = None
        if i > 0:
            before = previous_trading_day(t, start, cfg)
            if before is not None:
                written = read_ledger(spark, path)
                opening = written.filter(F.col("biz_date") == F.lit(before))
        part = clustered_by_day(daily_ledger(t, start, end, cfg, opening=opening))
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("biz_date").parquet(path))
    return read_ledger(spark, path)

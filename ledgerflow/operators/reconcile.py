"""Ledger-level operators and the reconciliation against the external statement.

The ledger is large (positions x days); everything here either keeps its
rows (carry, overlay) or shrinks it to one row per day before joining to the
statement, whose day-level tables are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, LedgerConfig
from ledgerflow.sources.days import day_table, index_to_date

MONEY = "decimal(38,6)"


def _z(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def carry_forward(ledger: DataFrame, quotes: DataFrame, calendar: DataFrame,
                  cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each non-zero ledger row moved to the next trading day and marked at that day's close.

    Positions without a quote that day are dropped, as the ledger drops them.
    """
    days = day_table(calendar, cfg.calendar_code).filter(F.col("is_trading"))
    idx = index_to_date(days)
    moved = (
        ledger.filter(F.coalesce(F.col("qty") != 0, F.lit(False)))
        .join(days.select(F.col("cal_date").alias("biz_date"), F.col("day_index").alias("_i")), "biz_date")
        .withColumn("_next", F.col("_i") + 1)
        .drop("biz_date")
        .join(idx.select(F.col("day_index").alias("_next"), "biz_date"), "_next")
    )
    q = quotes.select("biz_date", "exchange", "security", "sec_type", "close_price")
    return moved.select("biz_date", "account", "exchange", "security", "sec_type", "sec_type_name", "qty",
                        "cost").join(q, ["biz_date", "exchange", "security", "sec_type"], "inner").select(
        "biz_date", "account", "exchange", "security", "sec_type", "sec_type_name", "qty", "cost", "close_price",
        (F.col("close_price") * F.col("qty").cast("decimal(20,0)")).cast(MONEY).alias("market_value"),
    )


def fair_value_overlay(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Replace market value and fair price where a valuation price matches day, exchange and security.

    ``prices`` has one row per key (see ``valuation.overlay_prices``); only
    rows with a non-zero quantity are revalued.
    """
    p = prices.select("biz_date", "exchange", "security", F.col("fair_price_raw").alias("_fp"),
                      F.lit(True).alias("_hit"))
    j = ledger.join(p, ["biz_date", "exchange", "security"], "left")
    on = F.coalesce(F.col("_hit"), F.lit(False)) & F.coalesce(F.col("qty") != 0, F.lit(False))
    mv = F.round(F.col("qty").cast("decimal(20,0)") * F.round(F.col("_fp"), 4), 2)
    return j.select(
        "biz_date", "account", "exchange", "security", "sec_type", "qty", "close_price",
        F.when(on, F.round(F.col("_fp"), 3)).cast("decimal(18,6)").alias("fair_price"),
        F.when(on, mv).otherwise(F.col("market_value")).cast(MONEY).alias("market_value"),
    )


def ledger_daily_totals(ledger: DataFrame) -> DataFrame:
    """Totals per day over all accounts, with the composite measures.

    spread = realized + in-kind + substitution; ETF cash = settled cash
    difference + refund; non-spread = refund + basket cash difference +
    dividend - fee.  Each term reads NULL as 0.
    """
    return ledger.groupBy("biz_date").agg(
        F.sum(_z("qty")).alias("qty"),
        F.sum(_z("cost")).cast(MONEY).alias("cost"),
        F.sum(_z("market_value")).cast(MONEY).alias("market_value"),
        F.sum(_z("unrealized_change")).cast(MONEY).alias("unrealized_change"),
        F.sum(_z("realized") + _z("in_kind") + _z("cash_subst")).cast(MONEY).alias("spread"),
        F.sum(_z("fee")).cast(MONEY).alias("fee"),
        F.sum(_z("dividend")).cast(MONEY).alias("dividend"),
        F.sum(_z("cash_diff_settled") + _z("cash_refund")).cast(MONEY).alias("etf_cash"),
        F.sum(_z("cash_refund") + _z("cash_diff_basket") + _z("dividend") - _z("fee")).cast(MONEY)
        .alias("non_spread"),
        F.sum("pnl").cast(MONEY).alias("pnl"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def add_financing(ledger: DataFrame, fin: DataFrame, corrected: bool = False) -> DataFrame:
    """Ledger P&L per day plus the financing P&L, added once per ledger row.

    A day without financing P&L has NULL ``total_pnl``.  ``corrected`` adds the
    financing P&L once per day and reads a missing one as 0.  Financing has
    one row per day, so it is joined to the ledger's daily totals, not to its
    rows.
    """
    totals = ledger.groupBy("biz_date").agg(
        F.sum("pnl").cast(MONEY).alias("ledger_pnl"), F.count(F.lit(1)).alias("n_rows")
    )
    return totals.join(fin, "biz_date", "left").select(
        "biz_date", "ledger_pnl", "fin_pnl", "n_rows", _with_financing("ledger_pnl", corrected).alias("total_pnl"))


def _with_financing(pnl: str, corrected: bool) -> Column:
    """A day's ledger P&L plus its financing, from columns ``pnl``, ``fin_pnl`` and ``n_rows``."""
    if corrected:
        total = F.col(pnl) + F.coalesce(F.col("fin_pnl"), F.lit(0))
    else:
        total = F.col(pnl) + F.col("fin_pnl") * F.col("n_rows").cast("decimal(20,0)")
    return total.cast(MONEY)


def reconcile(left: DataFrame, right: DataFrame, keys: list[str], measures: list[str],
              left_name: str = "left", right_name: str = "right", money: str = MONEY) -> DataFrame:
    """Side-by-side comparison of two tables: for each measure, both values and their difference.

    Keys found on one side only still give a row; a missing side counts as 0,
    as do NULL measures.  There is no tolerance and no filter, so a table
    reconciled with itself gives zero differences everywhere.  Both inputs
    should have one row per key (day-level totals here), which keeps the full
    join small.
    """
    lhs = left.select(*keys, *[F.col(m).alias(f"_l_{m}") for m in measures])
    rhs = right.select(*keys, *[F.col(m).alias(f"_r_{m}") for m in measures])
    j = lhs.join(rhs, keys, "full")
    cols = [F.col(k) for k in keys]
    for m in measures:
        a = F.coalesce(F.col(f"_l_{m}"), F.lit(0)).cast(money)
        b = F.coalesce(F.col(f"_r_{m}"), F.lit(0)).cast(money)
        cols += [a.alias(f"{left_name}_{m}"), b.alias(f"{right_name}_{m}"), (a - b).cast(money).alias(f"diff_{m}")]
    return j.select(*cols)


def pnl_reconciliation(ledger: DataFrame, fin: DataFrame, statement: DataFrame,
                       corrected: bool = False) -> DataFrame:
    """Ledger (plus financing) against the statement, day by day: both sides and the differences."""
    ours = ledger_daily_totals(ledger).join(fin, "biz_date", "left").select(
        "biz_date", "spread", "non_spread", F.col("unrealized_change").alias("unrealized"), "fee",
        _with_financing("pnl", corrected).alias("pnl"),
    )
    theirs = statement.select(
        "biz_date", "spread", "non_spread", F.col("unrealized_change").alias("unrealized"), "fee", "pnl",
    )
    return reconcile(ours, theirs, ["biz_date"], ["spread", "non_spread", "unrealized", "fee", "pnl"],
                     "ledger", "statement")


def balance_reconciliation(ledger: DataFrame, statement_daily: DataFrame) -> DataFrame:
    """Daily ledger totals less the statement's, on ledger days; NULL where the statement lacks the day."""
    t = ledger_daily_totals(ledger)
    s = statement_daily.select(
        "biz_date", F.col("qty").alias("s_qty"), F.col("cost").alias("s_cost"),
        F.col("market_value").alias("s_mv"), F.col("spread").alias("s_spread"), F.col("fee").alias("s_fee"),
        F.col("etf_cash").alias("s_etf_cash"),
    )
    j = t.join(s, "biz_date", "left")
    return j.select(
        "biz_date",
        (F.col("qty") - F.col("s_qty")).alias("qty_diff"),
        (F.col("cost") - F.col("s_cost")).cast(MONEY).alias("cost_diff"),
        (F.col("spread") - F.col("s_spread")).cast(MONEY).alias("spread_diff"),
        (F.col("market_value") - F.col("s_mv")).cast(MONEY).alias("market_value_diff"),
        (F.col("fee") - F.col("s_fee")).cast(MONEY).alias("fee_diff"),
        (F.col("etf_cash") - F.col("s_etf_cash")).cast(MONEY).alias("etf_cash_diff"),
        F.col("qty").alias("ledger_qty"), F.col("s_qty").alias("statement_qty"),
    ).orderBy("biz_date")


def position_reconciliation(ledger: DataFrame, statement_holdings: DataFrame, start: str, end: str,
                            cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day and security: the main account's ledger holdings against the statement's.

    Quantity, cost and market value are summed per day and security on both
    sides (the statement's ordinary categories only) and compared with
    :func:`reconcile`.  Only ledger days are reported, so a day the statement
    lacks shows the whole ledger position as a difference.  Both sides shrink
    to one row per day and security before the join; the ledger's are written
    to the checkpoint folder, as its days are read from them too.
    """
    main = F.col("account") == cfg.main_account
    held = ledger.groupBy("biz_date", "security").agg(
        F.count(F.when(main, 1)).alias("n_main"),
        *(F.sum(F.when(main, F.col(c))).alias(c) for c in ("qty", "cost", "market_value")),
    ).checkpoint()
    ours = held.filter("n_main > 0")
    cat = F.col("category")
    theirs = (
        statement_holdings.filter(
            (F.col("account") == cfg.statement_account)
            & F.col("biz_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
            & cat.isNotNull() & ~cat.isin(*cfg.excluded_categories)
        )
        .groupBy("biz_date", "security")
        .agg(F.sum("qty").alias("qty"), F.sum("cost").alias("cost"), F.sum("market_value").alias("market_value"))
    )
    days = held.select("biz_date").distinct()
    both = reconcile(ours, theirs, ["biz_date", "security"], ["qty", "cost", "market_value"], "ledger", "statement")
    return both.join(days, "biz_date", "left_semi")

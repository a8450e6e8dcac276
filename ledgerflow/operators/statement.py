"""External statement and financing book: daily totals and P&L.

Each input shrinks to one row per day before it meets another, so the joins
and the one unpartitioned window here run over day-level tables only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, DEFAULT_LABELS, LedgerConfig, StatementLabels
from ledgerflow.functions.codes import sql_in
from ledgerflow.functions.dates import lit_date

MONEY_SUM = "decimal(28,2)"


def _z(c):
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))


def classify_statement_lines(lines: DataFrame, cfg: LedgerConfig = DEFAULT_CONFIG,
                             labels: StatementLabels = DEFAULT_LABELS) -> DataFrame:
    """Tag each cash line with the P&L buckets it counts in; buckets may overlap."""
    s = F.trim(F.col("summary"))
    m = F.trim(F.regexp_replace(F.col("memo"), "[0-9]", ""))
    cat = F.col("category")
    ordinary = cat.isNotNull() & ~cat.isin(*cfg.excluded_categories)

    def flag(c):
        return F.coalesce(c, F.lit(False))

    etf_cash = flag((s == labels.etf_cash) & ordinary)
    return lines.select(
        "biz_date", "account", "summary", "memo", "amount",
        etf_cash.alias("is_etf_cash"),
        flag(etf_cash & (m == labels.sub_red_diff_memo)).alias("is_sub_red_diff"),
        flag(etf_cash & (m == labels.cash_diff_memo)).alias("is_cash_diff"),
        flag(etf_cash & (m == labels.refund_memo)).alias("is_refund"),
        flag(ordinary & s.isin(*labels.fee_summaries)).alias("is_fee"),
        flag((s == labels.repo_summary) & (m == labels.repo_memo) & (cat == labels.repo_category)).alias("is_repo"),
    )


def statement_cash_pivot(lines: DataFrame, start: str, end: str, cfg: LedgerConfig = DEFAULT_CONFIG,
                         labels: StatementLabels = DEFAULT_LABELS) -> DataFrame:
    """Six daily cash buckets for the statement account over ``[start, end]``."""
    rows = lines.filter(
        (F.col("account") == cfg.statement_account)
        & F.col("biz_date").between(lit_date(start), lit_date(end))
        & F.col("amount").isNotNull() & (F.col("amount") != 0)
    )
    tagged = classify_statement_lines(rows, cfg, labels)

    def bucket(flag, value=F.col("amount")):
        return F.sum(F.when(F.col(flag), value).otherwise(F.lit(0))).cast(MONEY_SUM)

    return tagged.groupBy("biz_date").agg(
        bucket("is_sub_red_diff").alias("sub_red_diff"),
        bucket("is_etf_cash").alias("etf_cash"),
        bucket("is_cash_diff").alias("cash_diff"),
        bucket("is_refund").alias("refund"),
        bucket("is_fee", F.abs(F.col("amount"))).alias("fee"),
        bucket("is_repo").alias("repo"),
    )


def statement_positions(positions: DataFrame, start: str, end: str, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    cat = F.col("category")
    rows = positions.filter(
        (F.col("account") == cfg.statement_account)
        & F.col("biz_date").between(lit_date(start), lit_date(end))
        & cat.isNotNull() & ~cat.isin(*cfg.excluded_categories)
    )
    return rows.groupBy("biz_date").agg(
        F.sum("qty").alias("qty"),
        F.sum("cost").cast(MONEY_SUM).alias("cost"),
        F.sum("market_value").cast(MONEY_SUM).alias("market_value"),
        F.sum("spread").cast(MONEY_SUM).alias("spread"),
    )


STATEMENT_DAILY_COLUMNS = [
    "biz_date", "qty", "cost", "market_value", "spread", "sub_red_diff", "etf_cash", "cash_diff", "refund",
    "fee", "repo",
]


def statement_daily(positions_daily: DataFrame, cash_daily: DataFrame) -> DataFrame:
    """Holdings totals and cash buckets side by side, keeping days found in only one."""
    return positions_daily.join(cash_daily, "biz_date", "full").select(*STATEMENT_DAILY_COLUMNS)


def statement_pnl(daily: DataFrame, corrected: bool = False, start: str | None = None) -> DataFrame:
    """Statement P&L per day.

    By default NULLs propagate: a day missing from one side has NULL P&L, a
    NULL market value makes the next day's change NULL, and the first day's
    change is its whole market value.  ``corrected`` counts a missing side as
    0 (market value as its last known value), and with ``start`` the change
    of the first day is taken against the day before it: ``daily`` then
    carries earlier days, which are dropped after the change is computed.

    ``daily`` has one row per day, so the window without a partition key
    orders a few hundred rows per year in one task.
    """
    w = Window.orderBy("biz_date")
    rows = daily
    if corrected:
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = daily.select(
            "biz_date", *[_z(c).alias(c) for c in ["spread", "sub_red_diff", "cash_diff", "refund", "fee", "repo"]],
            F.last("market_value", ignorenulls=True).over(upto).alias("market_value"),
        )
    non_spread = F.col("cash_diff") + F.col("refund") - F.col("fee") + F.col("sub_red_diff")
    change = F.col("market_value") - F.lag("market_value", 1, 0).over(w)
    out = rows.select(
        "biz_date", "spread", non_spread.cast(MONEY_SUM).alias("non_spread"), "repo", "fee",
        change.cast(MONEY_SUM).alias("unrealized_change"),
    )
    pnl = F.col("spread") + F.col("non_spread") + F.col("repo") + F.col("unrealized_change")
    out = out.withColumn("pnl", pnl.cast(MONEY_SUM))
    if start is not None:
        out = out.filter(F.col("biz_date") >= lit_date(start))
    return out


def financing_pnl(financing: DataFrame, start: str, end: str, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily financing-book P&L on days whose year-to-date P&L is non-zero."""
    year = _z("year_fv") + _z("year_interest") + _z("year_trading") - _z("year_fee") - _z("year_accrued")
    day = _z("day_fv") + _z("day_interest") + _z("day_trading") - _z("day_fee") - _z("day_accrued")
    rows = financing.filter(
        (F.col("account") == cfg.financing_account)
        & (F.col("asset_class") == cfg.financing_class)
        & F.col("biz_date").between(lit_date(start), lit_date(end))
        & (year != 0)
    )
    return rows.groupBy("biz_date").agg(F.sum(day).cast(MONEY_SUM).alias("fin_pnl"))


# Reference SQL (DuckDB, feeds registered as views under their table names),
# for the statement account over 2024.

_C, _L = DEFAULT_CONFIG, DEFAULT_LABELS
_ORDINARY = f"(category IS NOT NULL AND category NOT IN ({sql_in(_C.excluded_categories)}))"

CLASSIFIED_CTE = f"""
lines AS (
  SELECT biz_date, account, category, summary, memo, amount, trim(summary) AS s,
         trim(regexp_replace(memo, '[0-9]', '', 'g')) AS m FROM stmt_cash
), flagged AS (
  SELECT biz_date, account, summary, memo, amount,
    coalesce(s = '{_L.etf_cash}' AND {_ORDINARY}, false) AS is_etf_cash,
    coalesce(s = '{_L.etf_cash}' AND {_ORDINARY} AND m = '{_L.sub_red_diff_memo}', false) AS is_sub_red_diff,
    coalesce(s = '{_L.etf_cash}' AND {_ORDINARY} AND m = '{_L.cash_diff_memo}', false) AS is_cash_diff,
    coalesce(s = '{_L.etf_cash}' AND {_ORDINARY} AND m = '{_L.refund_memo}', false) AS is_refund,
    coalesce({_ORDINARY} AND s IN ({sql_in(_L.fee_summaries)}), false) AS is_fee,
    coalesce(s = '{_L.repo_summary}' AND m = '{_L.repo_memo}' AND category = '{_L.repo_category}', false) AS is_repo
  FROM lines
)"""

CLASSIFY_STATEMENT_LINES_SQL = f"WITH {CLASSIFIED_CTE.strip()} SELECT * FROM flagged"

STATEMENT_DAILY_CTE = f"""
{CLASSIFIED_CTE.strip()}, cash AS (
  SELECT biz_date,
    CAST(SUM(CASE WHEN is_sub_red_diff THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS sub_red_diff,
    CAST(SUM(CASE WHEN is_etf_cash THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS etf_cash,
    CAST(SUM(CASE WHEN is_cash_diff THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS cash_diff,
    CAST(SUM(CASE WHEN is_refund THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS refund,
    CAST(SUM(CASE WHEN is_fee THEN abs(amount) ELSE 0 END) AS DECIMAL(28,2)) AS fee,
    CAST(SUM(CASE WHEN is_repo THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS repo
  FROM flagged
  WHERE account = '{_C.statement_account}' AND biz_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND amount IS NOT NULL AND amount <> 0
  GROUP BY biz_date
), pos AS (
  SELECT biz_date, CAST(SUM(qty) AS BIGINT) AS qty, CAST(SUM(cost) AS DECIMAL(28,2)) AS cost,
         CAST(SUM(market_value) AS DECIMAL(28,2)) AS market_value, CAST(SUM(spread) AS DECIMAL(28,2)) AS spread
  FROM stmt_positions
  WHERE account = '{_C.statement_account}' AND biz_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND {_ORDINARY}
  GROUP BY biz_date
), sd AS (
  SELECT coalesce(p.biz_date, c.biz_date) AS biz_date, p.qty, p.cost, p.market_value, p.spread,
         c.sub_red_diff, c.etf_cash, c.cash_diff, c.refund, c.fee, c.repo
  FROM pos p FULL JOIN cash c ON p.biz_date = c.biz_date
)"""

STATEMENT_CASH_PIVOT_SQL = f"WITH {STATEMENT_DAILY_CTE.strip()} SELECT * FROM cash"
STATEMENT_POSITIONS_SQL = f"WITH {STATEMENT_DAILY_CTE.strip()} SELECT * FROM pos"
STATEMENT_DAILY_SQL = f"WITH {STATEMENT_DAILY_CTE.strip()} SELECT * FROM sd"

STATEMENT_PNL_SQL = f"""
WITH {STATEMENT_DAILY_CTE.strip()}, w AS (
  SELECT biz_date, spread, CAST(cash_diff + refund - fee + sub_red_diff AS DECIMAL(28,2)) AS non_spread, repo, fee,
         CAST(market_value - lag(market_value, 1, 0) OVER (ORDER BY biz_date) AS DECIMAL(28,2)) AS unrealized_change
  FROM sd
)
SELECT *, CAST(spread + non_spread + repo + unrealized_change AS DECIMAL(28,2)) AS pnl FROM w
"""

FINANCING_PNL_SQL = f"""
SELECT biz_date, CAST(SUM(coalesce(day_fv, 0) + coalesce(day_interest, 0) + coalesce(day_trading, 0)
                          - coalesce(day_fee, 0) - coalesce(day_accrued, 0)) AS DECIMAL(28,2)) AS fin_pnl
FROM financing
WHERE account = '{_C.financing_account}' AND asset_class = '{_C.financing_class}'
  AND biz_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND coalesce(year_fv, 0) + coalesce(year_interest, 0) + coalesce(year_trading, 0) - coalesce(year_fee, 0)
      - coalesce(year_accrued, 0) <> 0
GROUP BY biz_date
"""

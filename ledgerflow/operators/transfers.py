"""Cash transfers: daily nets, running totals and the balance load.

Deposits and withdrawals are summed per account and calendar day first; the
running and year-to-date totals are windows over those daily rows, so a window
partition holds one row per account and day no matter how many raw movements
a hot account has.  Both windows cluster on the account, and Spark plans them
over one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import codes
from ledgerflow.functions.codes import sql_in
from ledgerflow.functions.dates import lit_date, prefix_date, sql_prefix_date

MONEY_SUM = "decimal(28,2)"


def transfer_rows(trades: DataFrame) -> DataFrame:
    return (
        trades.filter(F.col("event_code").isin(*codes.TRANSFER_CODES))
        .withColumn("biz_date", prefix_date("occur_time"))
        .filter(F.col("biz_date").isNotNull())
    )


def daily_transfers(trades: DataFrame) -> DataFrame:
    return transfer_rows(trades).groupBy("account", "biz_date").agg(
        F.sum(F.coalesce(F.col("net"), F.lit(0))).cast(MONEY_SUM).alias("transfer"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def running_total(df: DataFrame, keys: list[str], date: str, value: str, out: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w).cast(MONEY_SUM))


def year_to_date(df: DataFrame, keys: list[str], date: str, value: str, out: str) -> DataFrame:
    # The year is added to the partition, which a partitioning on ``keys``
    # already satisfies, so no second exchange is planned.
    w = (
        Window.partitionBy(*keys, F.year(date))
        .orderBy(date)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(out, F.sum(value).over(w).cast(MONEY_SUM))


def transfers_with_totals(trades: DataFrame) -> DataFrame:
    daily = daily_transfers(trades)
    both = running_total(daily, ["account"], "biz_date", "transfer", "transfer_total")
    return year_to_date(both, ["account"], "biz_date", "transfer", "transfer_ytd")


def transfers_running_total(trades: DataFrame) -> DataFrame:
    return running_total(daily_transfers(trades), ["account"], "biz_date", "transfer", "transfer_total").select(
        "account", "biz_date", "transfer_total"
    )


def transfers_year_to_date(trades: DataFrame) -> DataFrame:
    return year_to_date(daily_transfers(trades), ["account"], "biz_date", "transfer", "transfer_ytd").select(
        "account", "biz_date", "transfer_ytd"
    )


def cash_transfer_updates(trades: DataFrame, start: str, end: str) -> DataFrame:
    """The measures to write, per account and day with a transfer in ``[start, end]``.

    Totals include history before ``start``; the range filter is applied after
    the windows.
    """
    return transfers_with_totals(trades).filter(
        F.col("biz_date").between(lit_date(start), lit_date(end))
    ).select("biz_date", "account", "transfer", "transfer_ytd", "transfer_total")


def load_cash_transfers(target: DataFrame, trades: DataFrame, start: str, end: str) -> DataFrame:
    """Write daily, year-to-date and all-time transfers onto existing balance rows.

    Only matched rows change; rows without a transfer that day, or outside the
    range, keep their values, and nothing is inserted.
    """
    from ledgerflow.sinks.merge import update_matched

    updates = cash_transfer_updates(trades, start, end)
    return update_matched(target, updates, ["biz_date", "account"], ["transfer", "transfer_ytd", "transfer_total"])


def cash_transfers_filled_forward(target: DataFrame, trades: DataFrame) -> DataFrame:
    """Transfer totals on every target row, carried forward from the last day with a transfer.

    ``transfer`` is the day's net (0 without a transfer row); ``transfer_total``
    is the all-time total as of the day, history before the target's first
    day included; ``transfer_ytd`` is the same within the day's calendar year
    (0 before the year's first transfer).  This is an as-of lookup written as
    a union and ``last(..., ignorenulls)`` windows per account, so it never
    pairs rows: each account's partition holds its daily rows and its target
    days, one row per account and day at most.
    """
    totals = transfers_with_totals(trades).select(
        "account", "biz_date", "transfer", "transfer_ytd", "transfer_total", F.lit(0).alias("_order"))
    wanted = target.select("account", "biz_date", F.lit(1).alias("_order"))
    both = totals.unionByName(wanted, allowMissingColumns=True)
    # On a day with a transfer, its totals row sorts before the target row.
    w = Window.partitionBy("account").orderBy("biz_date", "_order").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carried = both.select(
        "account", "biz_date", "_order",
        F.last(F.when(F.col("_order") == 0, F.col("biz_date")), ignorenulls=True).over(w).alias("_last_day"),
        F.last("transfer", ignorenulls=True).over(w).alias("_transfer"),
        F.last("transfer_ytd", ignorenulls=True).over(w).alias("_ytd"),
        F.last("transfer_total", ignorenulls=True).over(w).alias("_total"),
    ).filter(F.col("_order") == 1)
    same_day = F.coalesce(F.col("_last_day") == F.col("biz_date"), F.lit(False))
    same_year = F.coalesce(F.year("_last_day") == F.year("biz_date"), F.lit(False))
    return carried.select(
        "biz_date", "account",
        F.when(same_day, F.col("_transfer")).otherwise(F.lit(0)).cast(MONEY_SUM).alias("transfer"),
        F.when(same_year, F.col("_ytd")).otherwise(F.lit(0)).cast(MONEY_SUM).alias("transfer_ytd"),
        F.coalesce(F.col("_total"), F.lit(0)).cast(MONEY_SUM).alias("transfer_total"),
    )


def rerun_cash_transfers(trades: DataFrame, path: str, start: str, end: str) -> list[str]:
    """Recompute the transfer measures of the days ``[start, end]`` in the table at ``path``.

    The table's own rows of those days are the target; the recomputed days
    are staged under the checkpoint folder (the table is also being read) and
    then replace those days only.  Returns the days that were emptied.
    """
    from ledgerflow.session import scratch_dir
    from ledgerflow.sinks.tables import replace_days
    from ledgerflow.sources.tables import TARGET_SCHEMAS

    spark = trades.sparkSession
    schema = TARGET_SCHEMAS["cash_balances"]
    current = spark.read.schema(schema).parquet(path).select(*schema.fieldNames()).filter(
        F.col("biz_date").between(lit_date(start), lit_date(end))
    )
    redone = load_cash_transfers(current, trades, start, end)
    staged = scratch_dir(spark, "cash_balances_rerun")
    redone.write.mode("overwrite").parquet(staged)
    return replace_days(spark.read.schema(schema).parquet(staged).select(*schema.fieldNames()), path, start, end)


def cash_transfer_run_audit(target: DataFrame, trades: DataFrame, start: str, end: str, path: str, log_path: str,
                            job: str = "load_cash_transfers") -> DataFrame:
    """Load the transfers onto ``target``, write it by day to ``path``, and log the run; returns the run log.

    The log gets one row per calendar day with the number of written balance
    rows that hold that day's transfers, read back from the table, or one
    failure row if the load fails.
    """
    from ledgerflow.session import ensure_checkpoint_dir
    from ledgerflow.sinks.merge import update_matched
    from ledgerflow.sinks.tables import run_audit, run_logged, write_by_day
    from ledgerflow.sources.calendar import date_spine
    from ledgerflow.sources.tables import TARGET_SCHEMAS

    spark = trades.sparkSession
    keys, measures = ["biz_date", "account"], ["transfer", "transfer_ytd", "transfer_total"]

    def body():
        ensure_checkpoint_dir(spark)
        updates = cash_transfer_updates(trades, start, end).checkpoint()
        write_by_day(update_matched(target, updates, keys, measures), path, cluster=True)
        written = spark.read.schema(target.schema).parquet(path)
        counts = written.join(updates, [*keys, *measures], "left_semi").groupBy("biz_date").agg(
            F.count(F.lit(1)).alias("row_count"))
        return run_audit(date_spine(spark, start, end), counts, job)

    run_logged(spark, job, log_path, body, day=start)
    return spark.read.schema(TARGET_SCHEMAS["run_log"]).parquet(log_path)


# Reference SQL (DuckDB, feeds registered as views under their table names).

DAILY_TRANSFERS_CTE = f"""
tr AS (
  SELECT account, {sql_prefix_date('occur_time')} AS biz_date, net FROM trade_log
  WHERE event_code IN ({sql_in(codes.TRANSFER_CODES)})
), daily AS (
  SELECT account, biz_date, CAST(SUM(coalesce(net, 0)) AS DECIMAL(28,2)) AS transfer, COUNT(*) AS n_rows
  FROM tr WHERE biz_date IS NOT NULL GROUP BY account, biz_date
), totals AS (
  SELECT daily.*,
    CAST(SUM(transfer) OVER (PARTITION BY account ORDER BY biz_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS transfer_total,
    CAST(SUM(transfer) OVER (PARTITION BY account, year(biz_date) ORDER BY biz_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS transfer_ytd
  FROM daily
)"""

DAILY_TRANSFERS_SQL = f"WITH {DAILY_TRANSFERS_CTE.strip()} SELECT account, biz_date, transfer, n_rows FROM daily"
TRANSFERS_RUNNING_TOTAL_SQL = f"WITH {DAILY_TRANSFERS_CTE.strip()} SELECT account, biz_date, transfer_total FROM totals"
TRANSFERS_YEAR_TO_DATE_SQL = f"WITH {DAILY_TRANSFERS_CTE.strip()} SELECT account, biz_date, transfer_ytd FROM totals"

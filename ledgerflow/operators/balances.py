"""Both balance loads in one run: cash transfers and restricted quantities, stored together or not at all."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.positions import load_restricted_balances, restricted_balances
from ledgerflow.operators.transfers import cash_transfer_updates, load_cash_transfers
from ledgerflow.sinks.versions import TableSet
from ledgerflow.sources.tables import TARGET_SCHEMAS

BALANCE_SCHEMAS = {"cash": TARGET_SCHEMAS["cash_balances"], "security": TARGET_SCHEMAS["security_balances"]}
_STATUS = "run string, target string, ok boolean, target_rows bigint, updated_rows bigint, message string"


def _counts(stored: DataFrame, updates: DataFrame, keys: list[str]) -> tuple[int, int]:
    hit = updates.select(*keys, F.lit(1).alias("_hit"))
    return tuple(stored.join(hit, keys, "left").agg(F.count(F.lit(1)), F.count("_hit")).first())


def load_balances(balances: TableSet, trades: DataFrame, holdings: DataFrame, start: str, end: str,
                  log_path: str) -> DataFrame:
    """Load both tables of ``balances`` and return the run's status, a row per table.

    Transfers are loaded for the days from ``start`` to ``end``, restricted
    quantities for all delivered days.  ``updated_rows`` counts stored rows that
    the load has values for.  If anything fails, neither table changes, the log
    at ``log_path`` gets ``ok`` false and the error for both, and the error is
    raised again.  The same load twice leaves tables and counts as they are.
    """
    spark, run = trades.sparkSession, uuid.uuid4().hex

    def log(rows: list[tuple]) -> None:
        spark.createDataFrame([(run, *row) for row in rows], _STATUS).coalesce(1).write.mode("append").parquet(log_path)

    try:
        stored = {name: balances.read(name) for name in BALANCE_SCHEMAS}
        groups = restricted_balances(holdings).where(F.col("market").isNotNull())
        cash = _counts(stored["cash"], cash_transfer_updates(trades, start, end), ["biz_date", "account"])
        security = _counts(stored["security"], groups, ["biz_date", "holder", "security", "market"])
        balances.publish({
            "cash": load_cash_transfers(stored["cash"], trades, start, end),
            "security": load_restricted_balances(stored["security"], holdings),
        })
    except Exception as error:
        message = f"{type(error).__name__}: {error}"[:4000]
        log([(target, False, None, None, message) for target in BALANCE_SCHEMAS])
        raise
    log([("cash", True, *cash, None), ("security", True, *security, None)])
    return spark.read.schema(_STATUS).parquet(log_path).where(F.col("run") == run).select(
        "target", "ok", "target_rows", "updated_rows")

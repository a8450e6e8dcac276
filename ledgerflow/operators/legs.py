"""Per-position daily legs that need no running state.

Share movements, fund cash legs, dividends and custody fees are plain
conditional sums over the aggregated fills, grouped by position key and day.
They are the additive parts of the ledger; quantity and cost recurrences live
in :mod:`ledgerflow.operators.fold`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import codes
from ledgerflow.functions.codes import sql_in
from ledgerflow.operators.events import KEYED_FILLS_CTE, POSITION_KEY

MONEY_SUM = "decimal(28,2)"


def _z(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def share_movements(keyed: DataFrame) -> DataFrame:
    code = F.col("event_code")
    rows = keyed.filter(code.isin(*codes.SHARE_IN_CODES, *codes.SHARE_OUT_CODES))
    delta = F.when(code.isin(*codes.SHARE_IN_CODES), _z("qty")).otherwise(-_z("qty"))
    return rows.groupBy(*POSITION_KEY).agg(
        F.sum(delta).cast("bigint").alias("share_delta"), F.count(F.lit(1)).alias("n_events")
    )


def etf_cash_legs(keyed: DataFrame) -> DataFrame:
    code = F.col("event_code")
    legs = (*codes.CASH_SUBST_IN, *codes.CASH_SUBST_OUT, *codes.REFUND_CODES, *codes.CASH_DIFF_CODES)
    g = F.coalesce(F.col("gross"), F.lit(0))

    def signed(pos, neg):
        return F.sum(F.when(code.isin(*pos), g).when(code.isin(*neg), -g).otherwise(F.lit(0))).cast(MONEY_SUM)

    return keyed.filter(code.isin(*legs)).groupBy(*POSITION_KEY).agg(
        signed(codes.CASH_SUBST_IN, codes.CASH_SUBST_OUT).alias("cash_subst"),
        signed(("005_002_012",), ("005_001_012",)).alias("cash_refund"),
        signed(("005_002_011",), ("005_001_011",)).alias("cash_diff_settled"),
    )


def dividend_income(keyed: DataFrame) -> DataFrame:
    return keyed.filter(F.col("event_code") == codes.DIVIDEND).groupBy(*POSITION_KEY).agg(
        F.sum(_z("gross")).cast(MONEY_SUM).alias("dividend")
    )


def custody_fees(keyed: DataFrame) -> DataFrame:
    return keyed.filter(F.col("event_code") == codes.CUSTODY_FEE).groupBy(*POSITION_KEY).agg(
        F.sum(F.abs(_z("net"))).cast(MONEY_SUM).alias("custody_fee")
    )


# Reference SQL (DuckDB, feeds registered as views under their table names).

_KEY_SQL = "booking_date, ledger_account, exchange, canonical_security, sec_type"

SHARE_MOVEMENTS_SQL = f"""
WITH {KEYED_FILLS_CTE.strip()}
SELECT {_KEY_SQL},
  CAST(SUM(CASE WHEN event_code IN ({sql_in(codes.SHARE_IN_CODES)}) THEN coalesce(qty, 0)
                ELSE -coalesce(qty, 0) END) AS BIGINT) AS share_delta,
  COUNT(*) AS n_events
FROM keyed WHERE event_code IN ({sql_in(codes.SHARE_IN_CODES + codes.SHARE_OUT_CODES)})
GROUP BY ALL
"""

ETF_CASH_LEGS_SQL = f"""
WITH {KEYED_FILLS_CTE.strip()}
SELECT {_KEY_SQL},
  CAST(SUM(CASE WHEN event_code IN ({sql_in(codes.CASH_SUBST_IN)}) THEN coalesce(gross, 0)
                WHEN event_code IN ({sql_in(codes.CASH_SUBST_OUT)}) THEN -coalesce(gross, 0) ELSE 0 END)
       AS DECIMAL(28,2)) AS cash_subst,
  CAST(SUM(CASE WHEN event_code = '005_002_012' THEN coalesce(gross, 0)
                WHEN event_code = '005_001_012' THEN -coalesce(gross, 0) ELSE 0 END) AS DECIMAL(28,2)) AS cash_refund,
  CAST(SUM(CASE WHEN event_code = '005_002_011' THEN coalesce(gross, 0)
                WHEN event_code = '005_001_011' THEN -coalesce(gross, 0) ELSE 0 END)
       AS DECIMAL(28,2)) AS cash_diff_settled
FROM keyed
WHERE event_code IN ({sql_in(codes.CASH_SUBST_IN + codes.CASH_SUBST_OUT + codes.REFUND_CODES + codes.CASH_DIFF_CODES)})
GROUP BY ALL
"""

DIVIDEND_INCOME_SQL = f"""
WITH {KEYED_FILLS_CTE.strip()}
SELECT {_KEY_SQL}, CAST(SUM(coalesce(gross, 0)) AS DECIMAL(28,2)) AS dividend
FROM keyed WHERE event_code = '{codes.DIVIDEND}' GROUP BY ALL
"""

CUSTODY_FEES_SQL = f"""
WITH {KEYED_FILLS_CTE.strip()}
SELECT {_KEY_SQL}, CAST(SUM(abs(coalesce(net, 0))) AS DECIMAL(28,2)) AS custody_fee
FROM keyed WHERE event_code = '{codes.CUSTODY_FEE}' GROUP BY ALL
"""

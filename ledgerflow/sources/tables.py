"""Feed schemas and readers.

Every feed is read with an explicit schema so that a drifting file fails loudly
instead of being inferred.  Codes stay strings because leading zeros matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(18, 6)
EXACT = T.DecimalType(38, 6)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S = T.StringType()
L = T.LongType()

SCHEMAS: dict[str, T.StructType] = {
    "trade_log": _schema(
        ("log_id", L), ("occur_time", S), ("settle_time", S), ("account", S), ("event_code", S),
        ("exchange", S), ("security", S), ("sec_type", S), ("qty", L), ("gross", MONEY), ("net", MONEY),
    ),
    "quotes": _schema(
        ("occur_time", S), ("exchange", S), ("security", S), ("sec_type", S), ("close_price", PRICE),
    ),
    "trading_calendar": _schema(("cal_code", S), ("cal_date", T.DateType()), ("is_trading", T.BooleanType())),
    "event_types": _schema(("event_code", S), ("description", S)),
    "security_types": _schema(("sec_type", S), ("sec_type_name", S)),
    "etf_baskets": _schema(
        ("security", S), ("listed_security", S), ("prev_trading_date", S), ("unit_size", L),
        ("cash_per_unit", MONEY),
    ),
    "fair_prices": _schema(
        ("hold_date", S), ("market", S), ("security", S), ("fair_price", PRICE), ("view_type", S),
        ("account", S), ("status", S),
    ),
    "financing": _schema(
        ("biz_date", T.DateType()), ("account", S), ("asset_class", S),
        ("day_fv", MONEY), ("year_fv", MONEY), ("day_interest", MONEY), ("year_interest", MONEY),
        ("day_trading", MONEY), ("year_trading", MONEY), ("day_fee", MONEY), ("year_fee", MONEY),
        ("day_accrued", MONEY), ("year_accrued", MONEY),
    ),
    "stmt_positions": _schema(
        ("biz_date", T.DateType()), ("account", S), ("security", S), ("category", S), ("qty", L),
        ("cost", MONEY), ("market_value", MONEY), ("spread", MONEY),
    ),
    "stmt_cash": _schema(
        ("biz_date", T.DateType()), ("account", S), ("category", S), ("summary", S), ("memo", S),
        ("amount", MONEY),
    ),
    "holdings": _schema(
        ("occur_time", S), ("holder", S), ("security", S), ("security_name", S), ("exchange", S),
        ("sec_type", S), ("qty", L), ("available", L), ("unsaleable", L), ("pledged", L),
        ("pledge_usable", L), ("sale_restricted", L),
    ),
    "derivative_positions": _schema(
        ("occur_time", S), ("holder", S), ("security", S), ("security_name", S), ("exchange", S),
        ("product", S), ("buy_sell", S), ("qty", L), ("usable_prior", L), ("usable_today", L),
        ("frozen", L),
    ),
    "derivative_contracts": _schema(("security", S), ("exchange", S), ("product", S), ("multiplier", L)),
    "derivative_prices": _schema(("biz_date", T.DateType()), ("security", S), ("settle_price", PRICE)),
    "derivative_fills": _schema(
        ("fill_id", L), ("occur_time", S), ("holder", S), ("security", S), ("buy_sell", S), ("open_close", S),
        ("qty", L), ("price", PRICE), ("fee", MONEY),
    ),
}

# Targets written by the loaders.
TARGET_SCHEMAS: dict[str, T.StructType] = {
    "cash_balances": _schema(
        ("biz_date", T.DateType()), ("account", S), ("transfer", T.DecimalType(28, 2)),
        ("transfer_ytd", T.DecimalType(28, 2)), ("transfer_total", T.DecimalType(28, 2)),
    ),
    "security_balances": _schema(
        ("biz_date", T.DateType()), ("holder", S), ("security", S), ("market", S), ("pledged", L),
        ("pledge_usable", L), ("unsaleable", L), ("sale_restricted", L),
    ),
    "positions": _schema(
        ("biz_date", T.DateType()), ("holder", S), ("security", S), ("market", S), ("asset_class", S),
        ("side", S), ("seat", S), ("qty", L), ("available", L), ("unsaleable", L), ("security_name", S),
        ("source", S), ("loaded_at", T.TimestampType()),
    ),
    "ledger": _schema(
        ("biz_date", T.DateType()), ("account", S), ("exchange", S), ("security", S), ("sec_type", S),
        ("sec_type_name", S), ("close_price", PRICE), ("fair_price", PRICE), ("qty", L), ("cost", EXACT),
        ("market_value", EXACT), ("realized", EXACT), ("fee", EXACT), ("in_kind", EXACT), ("cash_subst", EXACT),
        ("cash_refund", EXACT), ("cash_diff_settled", EXACT), ("cash_diff_basket", EXACT), ("dividend", EXACT),
        ("unrealized_change", EXACT), ("pnl", EXACT), ("anomaly", T.BooleanType()),
    ),
    "run_log": _schema(
        ("job", S), ("biz_date", T.DateType()), ("ok", T.BooleanType()), ("message", S), ("row_count", L),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one feed under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(base_dir, name))


class Tables:
    """Lazy access to the feeds of one folder: ``Tables(spark, dir).trade_log``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def replaced(self, **tables: DataFrame) -> "Tables":
        """The same feeds with some tables given instead of read."""
        other = Tables(self.spark, self.base_dir)
        other._cache = self._cache | tables
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

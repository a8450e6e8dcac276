"""Value at risk of registry holdings by historical simulation.

Today's holdings are carried through the price moves of past trading days; the
loss that only a few of these days exceed is the value at risk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, LedgerConfig
from ledgerflow.functions import codes
from ledgerflow.functions.dates import lit_date, prefix_date
from ledgerflow.sources.calendar import trading_days
from ledgerflow.sources.small import broadcast_small

#: Trading days replayed, the valued day included.
SCENARIOS = 100
#: The value at risk is the gain of this rank, from the lowest.
RANK = 5


def market_prices(day_quotes: DataFrame) -> DataFrame:
    """(biz_date, market, security, price): the close of a security whatever its type; none where closes differ."""
    market = codes.map_market(F.col("exchange"), "balances").alias("market")
    return (
        day_quotes.select("biz_date", market, "security", "close_price").dropna()
        .groupBy("biz_date", "market", "security")
        .agg(F.min("close_price").alias("price"), F.max("close_price").alias("highest"))
        .where("price = highest").drop("highest")
    )


def price_moves(prices: DataFrame, days: DataFrame, scenarios: int = SCENARIOS) -> DataFrame:
    """Each price with ``moves``: the relative changes of the latest trading days up to its own, which comes last.

    A change is 0 where one of its two prices is missing or not positive.  Days
    before a security's first price are left out.
    """
    series = Window.partitionBy("market", "security").orderBy("day_index")
    before = F.when(F.lag("day_index").over(series) == F.col("day_index") - 1, F.lag("price").over(series))
    move = F.when((F.col("price") > 0) & (before > 0), F.col("price").cast("double") / before.cast("double") - 1)
    indexed = prices.join(broadcast_small(days.select("biz_date", "day_index")), "biz_date")
    gaps = F.sequence("day_index", F.coalesce(F.lead("day_index").over(series) - 1, "day_index"))
    # Days without a price get a row of their own, so that a place in ``moves`` stands for a day.
    daily = indexed.select("*", F.coalesce(move, F.lit(0.0)).alias("move"), gaps.alias("gaps")).select(
        "biz_date", "market", "security", "price", "move", F.posexplode("gaps").alias("missing", "slot"))
    latest = Window.partitionBy("market", "security").orderBy("slot").rowsBetween(1 - scenarios, 0)
    moves = F.collect_list(F.when(F.col("missing") == 0, F.col("move")).otherwise(0.0)).over(latest)
    return daily.withColumn("moves", moves).where("missing = 0").select("biz_date", "market", "security", "price", "moves")


def value_at_risk(holdings: DataFrame, day_quotes: DataFrame, calendar: DataFrame, start: str,
                  scenarios: int = SCENARIOS, rank: int = RANK, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """(biz_date, holder, market_value, value_at_risk, unpriced) per holder and trading day from ``start`` on.

    Holdings that agree in day, holder, market, security and quantity are
    copies and count once.  Those without a market or price have no value and
    are counted in ``unpriced``.
    """
    days = trading_days(calendar, cfg.calendar_code)
    held = holdings.select(
        prefix_date("occur_time").alias("biz_date"), "holder",
        codes.map_market(F.col("exchange"), "balances").alias("market"), "security", "qty",
    ).where(F.col("biz_date") >= lit_date(start)).distinct()
    held = held.join(broadcast_small(days.select("biz_date")), "biz_date", "left_semi")
    valued = held.join(price_moves(market_prices(day_quotes), days, scenarios), ["biz_date", "market", "security"], "left")
    valued = valued.withColumn("value", (F.col("qty") * F.col("price")).cast("decimal(38,6)"))
    # One sum per scenario: partial sums are built before the shuffle, and no row is repeated.
    gains = [F.sum(F.col("value").cast("double") * F.try_element_at("moves", F.lit(-k))) for k in range(1, scenarios + 1)]
    totals = valued.groupBy("biz_date", "holder").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,6)").alias("market_value"),
        F.count_if(F.col("price").isNull()).alias("unpriced"),
        F.array(*[F.coalesce(g, F.lit(0.0)) for g in gains]).alias("gains"),
    )
    loss = F.lit(0.0) - F.sort_array("gains")[rank - 1]
    return totals.select("biz_date", "holder", "market_value", loss.alias("value_at_risk"), "unpriced")

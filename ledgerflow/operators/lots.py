"""Futures and options by lots: closing fills use up the oldest open lots first.

No lot is ever paired with a close.  The units a position has opened are
numbered in the order of its lots, and the units it has closed in the order of
its closes.  As the oldest go first, the first x closed units cost what the
first x opened units cost, so a day's result needs only the cost of all units
closed by its end: a lookup of one number on one line.

Closes beyond the open quantity have no lot.  The open quantity is therefore
the running sum of opens less closes, minus the lowest value that sum has had
below zero.

Running values are built in two steps, within a day and over days, so the fills
of a busy contract are spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import prefix_date
from ledgerflow.sources.small import broadcast_small

MONEY = "decimal(38,6)"
KEY = ["holder", "security", "side"]
POSITION = ["holder", "security"]


def _before(keys: list[str], *order: str):
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _up_to(keys: list[str], *order: str):
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def checked_fills(fills: DataFrame, contracts: DataFrame) -> DataFrame:
    """Fills with their day, side (``L`` long, ``S`` short), contract multiplier and ``problem``.

    ``problem`` names what keeps a fill from being booked and is NULL for a valid one.
    """
    known = broadcast_small(contracts.select("security", "multiplier").dropDuplicates(["security"]))
    buys, opens = F.col("buy_sell") == "B", F.col("open_close") == "O"
    rows = fills.join(known, "security", "left").withColumn("biz_date", prefix_date("occur_time"))
    problem = (
        F.when(F.col("biz_date").isNull(), "date")
        .when(~F.coalesce(F.col("buy_sell").isin("B", "S"), F.lit(False)), "buy_sell")
        .when(~F.coalesce(F.col("open_close").isin("O", "C"), F.lit(False)), "open_close")
        .when(~F.coalesce(F.col("qty") > 0, F.lit(False)), "qty")
        .when(F.col("price").isNull(), "price")
        .when(F.col("multiplier").isNull(), "contract")
    )
    return rows.select(
        *fills.columns, "biz_date", F.when(buys == opens, "L").otherwise("S").alias("side"), opens.alias("opens"),
        "multiplier", problem.alias("problem"))


def _within_days(valid: DataFrame) -> DataFrame:
    """Fills with the sum of the day's moves so far (``run``) and its lowest value so far (``low``)."""
    so_far = _up_to([*KEY, "biz_date"], "occur_time", "fill_id")
    moved = F.when(F.col("opens"), F.col("qty")).otherwise(-F.col("qty"))
    return valid.withColumn("run", F.sum(moved).over(so_far)).withColumn("low", F.min("run").over(so_far))


def open_quantities(valid: DataFrame) -> DataFrame:
    """Per position side and day with a fill: ``open_qty`` at its end, and the running sum and its low before it."""
    moved = F.when(F.col("opens"), F.col("qty")).otherwise(-F.col("qty"))
    days = _within_days(valid).groupBy(*KEY, "biz_date").agg(F.sum(moved).alias("net"), F.min("low").alias("low"))
    earlier = _before(KEY, "biz_date")
    level = days.withColumn("level", F.coalesce(F.sum("net").over(earlier), F.lit(0)))
    return level.withColumn("lowest", F.least(F.lit(0), F.min(F.col("level") + F.col("low")).over(earlier))).select(
        *KEY, "biz_date", "level", "lowest",
        (F.col("level") + F.col("net") - F.least("lowest", F.col("level") + F.col("low"))).alias("open_qty"))


def _daily_sides(valid: DataFrame) -> DataFrame:
    """Per position side and day with a fill: units and cost opened, units closed with a lot and their proceeds."""
    rows = _within_days(valid).join(open_quantities(valid), [*KEY, "biz_date"])
    in_order = Window.partitionBy(*KEY, "biz_date").orderBy("occur_time", "fill_id")
    left = F.col("level") + F.col("run") - F.least("lowest", F.col("level") + F.col("low"))
    rows = rows.withColumn("left", left)
    had = F.coalesce(F.lag("left").over(in_order), F.col("level") - F.col("lowest"))
    rows = rows.withColumn("matched", F.when(F.col("opens"), 0).otherwise(had - F.col("left")))
    opened = F.when(F.col("opens"), F.col("qty")).otherwise(0)
    days = rows.groupBy(*KEY, "biz_date").agg(
        F.first("multiplier").alias("multiplier"), F.first("open_qty").alias("open_qty"),
        F.sum(opened).alias("opened"), F.sum(_amount(opened, F.col("price"))).cast(MONEY).alias("opened_cost"),
        F.sum(_amount(F.col("matched"), F.col("price"))).cast(MONEY).alias("proceeds"),
        F.sum(F.when(~F.col("opens"), F.col("qty") - F.col("matched")).otherwise(0)).alias("unmatched_qty"),
        F.sum(F.coalesce("fee", F.lit(0))).cast("decimal(28,2)").alias("fee"))
    so_far = _up_to(KEY, "biz_date")
    return days.withColumns({
        "all_opened": F.sum("opened").over(so_far), "all_cost": F.sum("opened_cost").over(so_far).cast(MONEY)})


def _amount(qty, price):
    return qty.cast("decimal(19,0)") * price


def _with_closed_cost(days: DataFrame, valid: DataFrame) -> DataFrame:
    """Add the cost of all units closed by the end of each day.

    The last closed unit is looked up on the line of opened units: first the
    day whose lots hold it, then the lot within that day.
    """
    asked = days.withColumns({"at": F.col("all_opened") - F.col("open_qty"), "asks": F.lit(1)})
    lot_days = days.where("opened > 0").select(
        *KEY, (F.col("all_opened") - F.col("opened")).alias("at"), F.lit(0).alias("asks"),
        F.struct(F.col("biz_date").alias("day"), (F.col("all_opened") - F.col("opened")).alias("first"),
                 (F.col("all_cost") - F.col("opened_cost")).cast(MONEY).alias("cost")).alias("lot_day"))
    line = asked.unionByName(lot_days, allowMissingColumns=True)
    found = line.withColumn("lot_day", F.last("lot_day", ignorenulls=True).over(_up_to(KEY, "at", "asks"))).where("asks = 1")

    in_day = _before([*KEY, "biz_date"], "occur_time", "fill_id")
    amount = _amount(F.col("qty"), F.col("price"))
    lots = valid.where("opens").select(
        *KEY, F.col("biz_date").alias("day"), F.coalesce(F.sum("qty").over(in_day), F.lit(0)).alias("at"),
        F.lit(0).alias("asks"), "price", F.coalesce(F.sum(amount).over(in_day), F.lit(0)).cast(MONEY).alias("cost"))
    lots = lots.select(*KEY, "day", "at", "asks", F.struct("at", "price", "cost").alias("lot"))
    line = found.withColumns({"day": F.col("lot_day.day"), "at": F.col("at") - F.col("lot_day.first")}).unionByName(
        lots, allowMissingColumns=True)
    found = line.withColumn(
        "lot", F.last("lot", ignorenulls=True).over(_up_to([*KEY, "day"], "at", "asks"))).where("asks = 1")
    cost = F.col("lot_day.cost") + F.col("lot.cost") + _amount(F.col("at") - F.col("lot.at"), F.col("lot.price"))
    return found.withColumn("closed_cost", F.coalesce(cost, F.lit(0)).cast(MONEY)).select(*days.columns, "closed_cost")


def _last_prices(prices: DataFrame, last_day) -> DataFrame:
    """Per contract and calendar day up to ``last_day``: the latest settlement price known by then."""
    known = prices.where(F.col("settle_price").isNotNull()).groupBy("security", "biz_date").agg(
        F.max("settle_price").alias("settle_price"))
    following = F.lead("biz_date").over(Window.partitionBy("security").orderBy("biz_date"))
    until = F.greatest("biz_date", F.coalesce(F.date_sub(following, 1), F.lit(last_day).cast("date")))
    return known.withColumn("until", until).select(
        "security", F.explode(F.sequence("biz_date", "until")).alias("biz_date"), "settle_price")


def derivatives_pnl(valid: DataFrame, prices: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Daily result per holder and contract: one row per day with a fill or, on trading days, with open lots.

    ``valid`` are :func:`checked_fills` without a problem, ``trading_days`` has
    one ``biz_date`` per trading day.  Days without fills are reported up to the
    last day that has a price.
    """
    sides = _with_closed_cost(_daily_sides(valid).checkpoint(), valid)
    earlier = F.lag("closed_cost", 1, 0).over(Window.partitionBy(*KEY).orderBy("biz_date"))
    long = F.col("side") == "L"
    gain = F.col("proceeds") - (F.col("closed_cost") - earlier)
    sides = sides.withColumns({
        "gain": F.when(long, gain).otherwise(-gain), "basis": F.col("all_cost") - F.col("closed_cost")})

    def of(side: str, column: str):
        return F.max(F.when(F.col("side") == side, F.col(column)))

    days = sides.groupBy(*POSITION, "biz_date").agg(
        F.first("multiplier").alias("multiplier"), of("L", "open_qty").alias("long_qty"),
        of("S", "open_qty").alias("short_qty"), of("L", "basis").alias("long_basis"),
        of("S", "basis").alias("short_basis"), F.sum("unmatched_qty").alias("unmatched_qty"),
        F.sum("gain").alias("gain"), F.sum("fee").alias("fee"))
    so_far = _up_to(POSITION, "biz_date")
    carried = {c: F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.lit(0))
               for c in ("long_qty", "short_qty", "long_basis", "short_basis")}
    following = F.lead("biz_date").over(Window.partitionBy(*POSITION).orderBy("biz_date"))
    # A checkpoint, as the last day with a fill is asked for before the result is built.
    days = days.withColumns({**carried, "following": following}).checkpoint()

    last_price = prices.agg(F.max("biz_date")).first()[0]
    last_fill = days.agg(F.max("biz_date")).first()[0]
    last_day = max((d for d in (last_price, last_fill) if d is not None), default=None)
    held = days.where(F.col("long_qty") + F.col("short_qty") > 0)
    until = F.least(F.date_sub("following", 1), F.lit(last_price).cast("date"))
    quiet = (
        held.withColumn("until", until).where(F.col("until") > F.col("biz_date"))
        .withColumn("biz_date", F.explode(F.sequence(F.date_add("biz_date", 1), "until"))).drop("until")
        .join(broadcast_small(trading_days.select("biz_date").distinct()), "biz_date")
        .withColumns({"unmatched_qty": F.lit(0), "gain": F.lit(0), "fee": F.lit(0)}))
    rows = days.unionByName(quiet).join(_last_prices(prices, last_day), ["security", "biz_date"], "left")

    value = (_amount(F.col("long_qty") - F.col("short_qty"), F.col("settle_price"))
             - F.col("long_basis") + F.col("short_basis"))
    in_order = Window.partitionBy(*POSITION).orderBy("biz_date")
    rows = rows.withColumns({
        "realized": (F.col("gain") * F.col("multiplier")).cast(MONEY),
        "unrealized": F.coalesce(value * F.col("multiplier"), F.lit(0)).cast(MONEY)})
    change = F.col("unrealized") - F.lag("unrealized", 1, 0).over(in_order)
    return rows.select(
        "biz_date", *POSITION, "long_qty", "short_qty", F.col("unmatched_qty").cast("bigint").alias("unmatched_qty"),
        "realized", "unrealized", F.col("fee").cast("decimal(28,2)").alias("fee"),
        (F.col("realized") - F.col("fee") + change).cast(MONEY).alias("pnl"))


def position_differences(valid: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Positions that follow from the fills against delivered snapshots, where the two differ.

    Each side of a position is followed from one known day to the next, a fill
    or a snapshot.  Snapshot days in between can only miss the position, so rows
    are made up for those alone.
    """
    side = F.when(F.col("buy_sell") == "B", "L").when(F.col("buy_sell") == "S", "S")
    delivered = snapshots.select(
        prefix_date("occur_time").alias("biz_date"), "holder", "security", side.alias("side"), "qty"
    ).where(F.col("biz_date").isNotNull()).distinct()
    snapshot_days = broadcast_small(delivered.select("biz_date").distinct().withColumn("compared", F.lit(True)))
    known = open_quantities(valid).select("biz_date", *KEY, F.col("open_qty").alias("fill_qty")).unionByName(
        delivered.withColumnRenamed("qty", "snapshot_qty"), allowMissingColumns=True)
    days = known.groupBy("biz_date", *KEY).agg(
        F.max("fill_qty").alias("fill_qty"), F.coalesce(F.sum("snapshot_qty"), F.lit(0)).alias("snapshot_qty"))
    days = days.withColumns({
        "fill_qty": F.coalesce(F.last("fill_qty", ignorenulls=True).over(_up_to(KEY, "biz_date")), F.lit(0)),
        "following": F.lead("biz_date").over(Window.partitionBy(*KEY).orderBy("biz_date"))})
    last = snapshot_days.agg(F.max("biz_date")).first()[0]
    until = F.coalesce(F.date_sub("following", 1), F.greatest("biz_date", F.lit(last).cast("date")))
    day = F.when(F.col("fill_qty") > 0, F.sequence("biz_date", until)).otherwise(F.array("biz_date"))
    spread = days.select("*", F.posexplode(day).alias("later", "day")).join(
        snapshot_days.withColumnRenamed("biz_date", "day"), "day")
    there = F.when(F.col("later") == 0, F.col("snapshot_qty")).otherwise(0)
    return spread.select(
        F.col("day").alias("biz_date"), *KEY, "fill_qty", there.cast("bigint").alias("snapshot_qty"),
        (F.col("fill_qty") - there).cast("bigint").alias("difference")).where("difference <> 0")

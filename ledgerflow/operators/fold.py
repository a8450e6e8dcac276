"""The position fold: quantity, average cost and daily marks as one recurrence.

Average cost cannot be written as a window sum: each disposal's cost depends
on the quantity and cost left by every earlier event, and whether a position
row exists at all depends on earlier carries.  So each position key's steps
are collected into one sorted array and folded with ``F.aggregate``, a JVM
higher-order function (no Python in the loop).  The array holds, per trading
day from the key's first appearance, one opening step (the day's close and
valuation price) followed by that day's aggregated events in code order and
the day's basket cash.  Its length is bounded by days x event codes, never by
the number of raw fills, because fills are aggregated before the shuffle.

The fold only carries state and emits each day's closing state; everything
that needs no state (the valuation overlay, the day-over-day unrealized
change and P&L) is computed afterwards by :func:`finish_days` with ordinary
column expressions and one window, which run in generated code instead of the
interpreted lambda.

Money is carried as ``decimal(38,6)``.  A disposal's new cost is
``C x (Q - q) / Q`` rounded half away from zero at 6 decimals, and the
realized result is the proceeds less the cost released, so rounding never
creates or loses money.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.config import DEFAULT_CONFIG, LedgerConfig
from ledgerflow.functions import codes

M = T.DecimalType(38, 6)
P = T.DecimalType(18, 6)

KEY = ["account", "exchange", "security", "sec_type"]

# Step kinds, in the order they apply within a day.
SNAPSHOT, OPEN, EVENT, BASKET = -1, 0, 1, 2

STEP_FIELDS = [
    ("d", T.IntegerType()),        # trading-day index
    ("kind", T.IntegerType()),
    ("code", T.StringType()),      # event code
    ("raw", T.StringType()),       # raw security code, tie-break
    ("q", T.LongType()),           # event quantity
    ("a", M),                      # event amount (in-kind valued at close)
    ("f", M),                      # fill fee
    ("n", M),                      # net amount
    ("p", P),                      # close on the event or opening day
    ("has_quote", T.BooleanType()),
    ("fp", P),                     # valuation price of the day
    ("has_fp", T.BooleanType()),
    ("name", T.StringType()),
    ("basket", M),
    # Opening snapshot values.
    ("s_qty", T.LongType()), ("s_cost", M), ("s_mv", M), ("s_close", P),
]
STEP_TYPE = T.StructType([T.StructField(n, t, True) for n, t in STEP_FIELDS])

ROW_FIELDS = [
    ("d", T.IntegerType()), ("name", T.StringType()), ("close", P), ("fp", P), ("has_fp", T.BooleanType()),
    ("qty", T.LongType()), ("cost", M), ("mv", M), ("realized", M), ("fee", M), ("in_kind", M),
    ("cash_subst", M), ("cash_refund", M), ("cash_diff_settled", M), ("cash_diff_basket", M), ("dividend", M),
    ("anomaly", T.BooleanType()), ("seeded", T.BooleanType()),
]
ROW_TYPE = T.StructType([T.StructField(n, t, True) for n, t in ROW_FIELDS])

STATE_FIELDS = [
    ("d", T.IntegerType()), ("has_row", T.BooleanType()), ("name", T.StringType()), ("close", P),
    ("qty", T.LongType()), ("cost", M), ("mv", M), ("realized", M), ("fee", M), ("in_kind", M),
    ("cash_subst", M), ("cash_refund", M), ("cash_diff_settled", M), ("cash_diff_basket", M),
    ("dividend", M), ("anomaly", T.BooleanType()), ("fp", P), ("has_fp", T.BooleanType()),
    ("last_close", P), ("seeded", T.BooleanType()),
    ("out", T.ArrayType(ROW_TYPE)),
]
STATE_TYPE = T.StructType([T.StructField(n, t, True) for n, t in STATE_FIELDS])


def _sql_in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _z(e: str) -> str:
    return f"coalesce({e}, 0)"


def _struct(fields: list[tuple[str, str]], vals: dict[str, str]) -> str:
    parts = []
    for name, dtype in fields:
        parts.append(f"'{name}', CAST({vals[name]} AS {dtype.simpleString()})")
    return "named_struct(" + ", ".join(parts) + ")"


def _closing_row(st: str) -> str:
    """SQL of the state's row for its day, as the fold leaves it."""
    return _struct(ROW_FIELDS, {n: f"{st}.{n}" for n, _ in ROW_FIELDS})


ROW_TYPE_SQL = ROW_TYPE.simpleString()


def zero_state_sql() -> str:
    vals = {n: "NULL" for n, _ in STATE_FIELDS}
    vals["has_row"] = "false"
    vals["out"] = f"CAST(array() AS array<{ROW_TYPE_SQL}>)"
    return _struct(STATE_FIELDS, vals)


def merge_sql(cfg: LedgerConfig = DEFAULT_CONFIG) -> str:
    """SQL lambda ``(st, x) -> new state`` applying one step."""
    corrected = cfg.corrected
    st, x = "st", "x"
    code = "x.code"
    p = "coalesce(x.p, st.close, st.last_close)" if corrected else "x.p"
    dec = "decimal(20,0)"
    # In-kind moves are valued at the day's close; without one, the corrected
    # rules value them at the last known close instead of leaving them NULL.
    in_kind_codes = ", ".join(f"'{c}'" for c in codes.IN_KIND_CODES)
    amt = (
        f"(CASE WHEN x.a IS NULL AND {code} IN ({in_kind_codes}) THEN {p} * CAST(x.q AS {dec}) ELSE x.a END)"
        if corrected else "x.a"
    )

    # A day closes when the next day opens; snapshot rows are emitted too,
    # flagged, so the day-over-day change can see them.
    emit = f"CASE WHEN st.has_row THEN concat(st.out, array({_closing_row(st)})) ELSE st.out END"
    last_close = "coalesce(st.close, st.last_close)"

    nonzero = "coalesce(st.qty <> 0, false)"
    adjacent = "coalesce(st.d = x.d - 1, false)"
    if corrected:
        carry_price = f"coalesce(x.p, {last_close})"
        carry = f"(st.has_row AND {adjacent} AND {nonzero})"
    else:
        carry_price = "x.p"
        carry = f"(st.has_row AND {adjacent} AND {nonzero} AND coalesce(x.has_quote, false))"

    same = {n: f"st.{n}" for n, _ in STATE_FIELDS}
    opened = {n: "NULL" for n, _ in STATE_FIELDS}
    opened.update(
        d="x.d", has_row=carry, name=f"CASE WHEN {carry} THEN st.name END",
        close=f"CASE WHEN {carry} THEN {carry_price} END", qty=f"CASE WHEN {carry} THEN st.qty END",
        cost=f"CASE WHEN {carry} THEN st.cost END",
        mv=f"CASE WHEN {carry} THEN {carry_price} * CAST(st.qty AS {dec}) END",
        anomaly="false", fp="x.fp", has_fp="x.has_fp", last_close=last_close, seeded="false", out=emit,
    )
    snap = {n: "NULL" for n, _ in STATE_FIELDS}
    snap.update(
        d="x.d", has_row="true", name="x.name", close="x.s_close", qty="x.s_qty", cost="x.s_cost", mv="x.s_mv",
        anomaly="false", has_fp="false", last_close="x.s_close", seeded="true", out="st.out",
    )

    # Acquisitions: a key without a row has every field NULL, so the matched
    # formulas also give the inserted values.
    acq_qty = f"({_z('st.qty')} + x.q)"
    acq = dict(same)
    acq.update(
        has_row="true", name="x.name", qty=acq_qty, cost=f"{_z('st.cost')} + {amt}", fee=f"{_z('st.fee')} + x.f",
        close=p,
        in_kind=f"{_z('st.in_kind')} + CASE WHEN {code} = '{codes.SUBSCRIBE_IN_KIND}' THEN {amt} ELSE 0 END",
        mv=f"{p} * CAST({acq_qty} AS {dec})",
    )

    # Disposals at average cost; the position may go short.
    vq, vc = _z("st.qty"), _z("st.cost")
    new_q = f"({vq} - {_z('x.q')})"
    new_c = f"(CASE WHEN {vq} <> 0 THEN ({vc} * CAST({new_q} AS {dec})) / CAST({vq} AS {dec}) ELSE 0 END)"
    released = f"(CASE WHEN {vq} <> 0 THEN {vc} - {new_c} ELSE 0 END)"
    disp = dict(same)
    disp.update(
        has_row="true", name="x.name", qty=new_q, cost=new_c, fee=f"{_z('st.fee')} + {_z('x.f')}",
        realized=f"{_z('st.realized')} + {_z(amt)} - {released}",
        in_kind=f"{_z('st.in_kind')} + CASE WHEN {code} = '{codes.REDEEM_IN_KIND}' THEN -{amt} ELSE 0 END",
        close=p, mv=f"{p} * CAST({new_q} AS {dec})",
    )
    disp_applies = "st.has_row" if not corrected else "true"

    # Option exercises: no cash, no fee.
    is_dlv = f"{code} = '{codes.EXERCISE_DELIVER}'"
    ex_qty = f"({_z('st.qty')} + CASE WHEN {is_dlv} THEN -x.q ELSE x.q END)"
    zero_q = "coalesce(st.qty = 0, false)"
    dlv_cost = f"(CASE WHEN {zero_q} THEN st.cost ELSE (st.cost * CAST(st.qty - x.q AS {dec})) / CAST(st.qty AS {dec}) END)"
    realized_base = _z("st.realized") if corrected else "st.realized"
    dlv_realized = f"CASE WHEN {zero_q} THEN {realized_base} ELSE {realized_base} - (st.cost - {dlv_cost}) END"
    ex_row = dict(same)
    ex_row.update(
        has_row="true", name="x.name", qty=ex_qty, cost=f"CASE WHEN {is_dlv} THEN {dlv_cost} ELSE st.cost END",
        realized=f"CASE WHEN {is_dlv} THEN {dlv_realized} ELSE {realized_base} END",
        close=p, mv=f"{p} * CAST({ex_qty} AS {dec})", anomaly=f"(st.anomaly OR ({is_dlv} AND {zero_q}))",
    )
    open_q = f"CASE WHEN {is_dlv} THEN {'-x.q' if corrected else 'x.q'} ELSE x.q END"
    ex_new = dict(same)
    ex_new.update(
        has_row="true", name="x.name", qty=open_q, cost="0", close=p, mv=f"{p} * CAST({open_q} AS {dec})",
        anomaly="false",
    )

    # Cash legs and share movements.
    za = _z("x.a")
    leg_q = (
        f"CASE WHEN {code} IN ({_sql_in(codes.SHARE_OUT_CODES)}) THEN -{_z('x.q')}"
        f" WHEN {code} IN ({_sql_in(codes.SHARE_IN_CODES)}) THEN {_z('x.q')} ELSE 0 END"
    )
    add_difference = f"CASE WHEN {code} = '005_001_011' THEN -{za} WHEN {code} = '005_002_011' THEN {za} ELSE 0 END"
    add_refund = f"CASE WHEN {code} = '005_001_012' THEN -{za} WHEN {code} = '005_002_012' THEN {za} ELSE 0 END"
    add_substitution = (
        f"CASE WHEN {code} IN ({_sql_in(codes.CASH_SUBST_OUT)}) THEN -{za}"
        f" WHEN {code} IN ({_sql_in(codes.CASH_SUBST_IN)}) THEN {za} ELSE 0 END"
    )
    add_dividend = f"CASE WHEN {code} = '{codes.DIVIDEND}' THEN x.a ELSE 0 END"
    leg_qty = f"({_z('st.qty')} + {leg_q})"
    leg = dict(same)
    leg.update(
        has_row="true", qty=leg_qty,
        cash_diff_settled=f"{_z('st.cash_diff_settled')} + {add_difference}",
        cash_refund=f"{_z('st.cash_refund')} + {add_refund}",
        cash_subst=f"{_z('st.cash_subst')} + {add_substitution}",
        fee=f"{_z('st.fee')} + x.f",
    )
    if corrected:
        leg.update(mv=f"CASE WHEN st.close IS NOT NULL THEN st.close * CAST({leg_qty} AS {dec}) ELSE st.mv END")
    leg_in = dict(leg)
    leg_in.update(dividend=f"CASE WHEN st.has_row THEN {_z('st.dividend')} + {_z(add_dividend)} ELSE {add_dividend} END")

    fee_row = dict(same)
    fee_row.update(has_row="true", fee=f"{_z('st.fee')} + abs(x.n)")
    bask = dict(same)
    bask.update(has_row="true", cash_diff_basket="x.basket")

    cases = [
        (f"x.kind = {OPEN}", opened),
        (f"x.kind = {SNAPSHOT}", snap),
        (f"x.kind = {BASKET}", bask),
        (f"{code} IN ({_sql_in(codes.ACQUIRE_CODES)})", acq),
        (f"{code} IN ({_sql_in(codes.DISPOSE_CODES)}) AND {disp_applies}", disp),
        (f"{code} IN ('{codes.EXERCISE_RECEIVE}', '{codes.EXERCISE_DELIVER}') AND st.has_row", ex_row),
        (f"{code} IN ('{codes.EXERCISE_RECEIVE}', '{codes.EXERCISE_DELIVER}')", ex_new),
        (f"{code} IN ({_sql_in(codes.CASH_OUT_GROUP)})", leg),
        (f"{code} IN ({_sql_in(codes.CASH_IN_GROUP)})", leg_in),
        (f"{code} = '{codes.CUSTODY_FEE}'", fee_row),
    ]
    # One CASE per step kind picks a whole new state struct.
    arms = " ".join(f"WHEN {cond} THEN {_struct(STATE_FIELDS, vals)}" for cond, vals in cases)
    return f"(st, x) -> CASE {arms} ELSE st END"


def finish_sql() -> str:
    return f"st -> CASE WHEN st.has_row THEN concat(st.out, array({_closing_row('st')})) ELSE st.out END"


def fold_sql(array_col: str, cfg: LedgerConfig = DEFAULT_CONFIG) -> str:
    return f"aggregate({array_col}, {zero_state_sql()}, {merge_sql(cfg)}, {finish_sql()})"


def fold_positions(steps: DataFrame, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fold each key's steps into its daily closing states (snapshot rows flagged ``seeded``).

    ``steps`` has the key columns plus the fields of :data:`STEP_TYPE`.  The
    result stays hash-partitioned by the key.
    """
    step = F.struct(*[F.col(n).cast(t).alias(n) for n, t in STEP_FIELDS])
    # The fold costs CPU per step, not bytes: a byte-sized partitioning would
    # let adaptive execution pack all keys into a few tasks.  An explicit
    # count keeps one task per shuffle partition, and the grouping reuses
    # this partitioning without a second exchange.
    parts = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = (
        steps.repartition(parts, *KEY)
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list(step)).alias("steps"))
    )
    rows = grouped.select(*KEY, F.explode(F.expr(fold_sql("steps", cfg))).alias("r"))
    return rows.select(*KEY, "r.*")


def _zero(c):
    return F.coalesce(c, F.lit(0))


def finish_days(states: DataFrame) -> DataFrame:
    """Overlay valuation prices, then add the day-over-day unrealized change and P&L.

    Where a valuation price exists and the quantity is non-zero, market value
    becomes ``round(qty x round(price, 4), 2)`` and the fair price
    ``round(price, 3)``.  With ``U = market value - cost`` (NULLs as 0), the
    change is today's U less the previous trading day's U of the key, or less
    0 when the key had no row that day.  The window partitions by the key,
    which the fold's output is already partitioned by, so it adds no shuffle.
    Snapshot rows only feed the change and are dropped.
    """
    qty, fp = F.col("qty"), F.col("fp")
    overlay = F.coalesce(F.col("has_fp"), F.lit(False)) & F.coalesce(qty != 0, F.lit(False))
    mv = F.when(overlay, F.round(qty.cast("decimal(20,0)") * F.round(fp, 4), 2)).otherwise(F.col("mv")).cast(M)
    fair = F.when(overlay, F.round(fp, 3)).cast(P)
    marked = states.withColumn("mv", mv).withColumn("fair", fair).withColumn(
        "_u", (_zero(F.col("mv")) - _zero(F.col("cost"))).cast(M))
    w = Window.partitionBy(*KEY).orderBy("d")
    prev_u = F.when(F.lag("d").over(w) == F.col("d") - 1, F.lag("_u").over(w)).otherwise(F.lit(0))
    dfv = (F.col("_u") - prev_u).cast(M)
    with_change = marked.withColumn("dfv", dfv)
    pnl = (
        _zero(F.col("realized")) + _zero(F.col("cash_diff_basket")) + _zero(F.col("cash_refund"))
        - _zero(F.col("fee")) + _zero(F.col("cash_subst")) + _zero(F.col("in_kind")) + _zero(F.col("dividend"))
        + _zero(F.col("dfv"))
    ).cast(M)
    return (
        with_change.withColumn("pnl", pnl)
        .filter(~F.coalesce(F.col("seeded"), F.lit(False)))
        .drop("_u", "seeded", "fp", "has_fp")
    )

"""One-minute taker volume: sparse minute sums, zero-filled series and aligned buy/sell bars.

Trades carry a Korean wall-clock ``time_kst``; a bar covers ``[m, m + 1 minute)`` labelled by ``m``.
Sums stay exact decimals until the output, so they never depend on input order or partitioning.

Zero-filling needs rows for minutes without trades. They are produced without any join: the
sparse minute sums of one series are ordered once (a window per series), each sparse minute
learns the series' span and the next minute that has trades, and expands into itself plus the
empty minutes up to that next one. A series' sparse sums hold at most one row per minute, so
even the busiest symbol's window is bounded by its time span, not by its trade count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takerflow.functions.sides import BUY, SELL
from takerflow.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    minute_of,
    ntz_from_micros,
    ntz_literal,
    ntz_micros,
)

DEFAULT_KEYS = ("exchange_name", "symbol")
#: First and last Korean wall-clock minute, as text or datetimes.
Bounds = tuple


def _zero() -> Column:
    return F.lit(0).cast("decimal(38,8)")


def _side_sum(side: str, measure: Column) -> Column:
    return F.sum(F.when(F.col("side") == side, measure))


def side_sums(
    trades: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, measure: str = "qty"
) -> DataFrame:
    """Exact per-minute sums for each side; a side with no trade in the minute is null."""
    m = F.col(measure)
    return trades.groupBy(*keys, minute_of(F.col("time_kst")).alias("timestamp")).agg(
        _side_sum(BUY, m).alias("buy"),
        _side_sum(SELL, m).alias("sell"),
        F.count(F.lit(1)).alias("trades"),
    )


def minute_side_volume(trades: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Sparse minute bars: only minutes with trades, null for a side without trades."""
    sums = side_sums(trades, keys)
    return sums.select(
        *keys,
        "timestamp",
        F.col("buy").cast("double").alias("taker_buy_volume"),
        F.col("sell").cast("double").alias("taker_sell_volume"),
        "trades",
    )


def _minutes(start_us: Column, end_us: Column) -> Column:
    """The minutes from ``start_us`` to ``end_us`` inclusive (empty when start is after end)."""
    return F.when(
        start_us <= end_us, F.sequence(start_us, end_us, F.lit(MICROS_PER_MINUTE))
    ).otherwise(F.array().cast("array<bigint>"))


def expand_minutes(rows: DataFrame, keep: Sequence[str], start_us: Column, end_us: Column) -> DataFrame:
    """One row per minute from ``start_us`` to ``end_us`` (as ``t``), with the ``keep`` columns.

    A stretch is first cut into whole days, then each day into minutes, so a long gap (a pair idle
    for months, or one far-off trade time) never builds an array of more than 1,440 minutes.
    """
    day = F.lit(MICROS_PER_DAY)
    bounded = rows.select(*keep, start_us.alias("_s"), end_us.alias("_e")).where(F.col("_s") <= F.col("_e"))
    days = bounded.select(
        *keep,
        "_s",
        "_e",
        F.explode(F.sequence(F.floor(F.col("_s") / day), F.floor(F.col("_e") / day))).alias("_d"),
    )
    first = F.greatest(F.col("_s"), F.col("_d") * day)
    last = F.least(F.col("_e"), F.col("_d") * day + day - F.lit(MICROS_PER_MINUTE))
    return days.select(*keep, F.explode(_minutes(first, last)).alias("t"))


def _ordered(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("timestamp")


def _whole(keys: Sequence[str]) -> Window:
    return _ordered(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_gaps(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sparse sums with each row's micros, the next sparse minute, and both sides' spans."""
    ts = F.col("timestamp")
    whole = _whole(keys)
    cols = [
        "*",
        ntz_micros(ts).alias("m_us"),
        ntz_micros(F.lead(ts).over(_ordered(keys))).alias("next_us"),
    ]
    if "buy" in sums.columns:
        cols += [
            ntz_micros(F.min(F.when(F.col("buy").isNotNull(), ts)).over(whole)).alias("fb_us"),
            ntz_micros(F.max(F.when(F.col("buy").isNotNull(), ts)).over(whole)).alias("lb_us"),
            ntz_micros(F.min(F.when(F.col("sell").isNotNull(), ts)).over(whole)).alias("fs_us"),
            ntz_micros(F.max(F.when(F.col("sell").isNotNull(), ts)).over(whole)).alias("ls_us"),
        ]
    return sums.select(*cols)


def _run_end() -> Column:
    """Last minute a sparse row stands for: itself and the empty minutes before the next row."""
    return F.coalesce(F.col("next_us") - F.lit(MICROS_PER_MINUTE), F.col("m_us"))


def zero_filled_side_volume(
    trades: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, bounds: Bounds | None = None
) -> DataFrame:
    """Every minute between a side's first and last trade minute, zero where it has no trade.

    Trades outside ``bounds`` (the first and last Korean minute) are ignored.
    """
    group = [*keys, "side"]
    sums = trades.groupBy(*group, minute_of(F.col("time_kst")).alias("timestamp")).agg(
        F.sum("qty").alias("volume")
    )
    gaps = with_gaps(within(sums, bounds), group)
    filled = expand_minutes(gaps, [*group, "m_us", "volume"], F.col("m_us"), _run_end())
    return filled.select(
        *group,
        ntz_from_micros(F.col("t")).alias("timestamp"),
        F.when(F.col("t") == F.col("m_us"), F.col("volume")).otherwise(_zero()).cast("double").alias("volume"),
    )


def within(rows: DataFrame, bounds: Bounds | None) -> DataFrame:
    """Rows whose ``timestamp`` lies in the bounds, both included; all rows without bounds."""
    if bounds is None:
        return rows
    return rows.where(F.col("timestamp").between(*map(ntz_literal, bounds)))


def bars_from_sums(
    sums: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, bounds: Bounds | None = None
) -> DataFrame:
    """Gap-free bars over the overlap of the buy and sell series, zero-filled.

    The overlap runs from the later first-side minute to the earlier last-side minute; a key
    with one side only, or with spans that do not meet, has no bars. Minutes outside ``bounds``
    (the first and last Korean minute) are ignored, so one absurd trade time stretches no series.
    """
    gaps = with_gaps(within(sums, bounds), keys)
    lo = F.greatest("fb_us", "fs_us")
    hi = F.least("lb_us", "ls_us")
    start = F.greatest(F.col("m_us"), lo)
    end = F.least(_run_end(), hi)
    both = F.col("fb_us").isNotNull() & F.col("fs_us").isNotNull()
    filled = expand_minutes(gaps.where(both), [*keys, "m_us", "buy", "sell"], start, end)
    here = F.col("t") == F.col("m_us")
    return filled.select(
        *keys,
        ntz_from_micros(F.col("t")).alias("timestamp"),
        F.when(here, F.coalesce(F.col("buy"), _zero())).otherwise(_zero()).cast("double").alias("taker_buy_volume"),
        F.when(here, F.coalesce(F.col("sell"), _zero())).otherwise(_zero()).cast("double").alias("taker_sell_volume"),
    )


def taker_volume_bars(
    trades: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    measure: str = "qty",
    bounds: Bounds | None = None,
) -> DataFrame:
    """Taker buy and sell volume per minute, gap-free over the minutes both sides overlap.

    Equal to zero-filling each side between its first and last minute and inner-joining the two
    series on time. Trades outside ``bounds`` (the first and last Korean minute) are ignored.
    """
    return bars_from_sums(side_sums(trades, keys, measure), keys, bounds)


def usd_measure(trades: DataFrame) -> DataFrame:
    """Quote-currency size: ``quote_qty`` on Binance (trades without it are dropped), else ``qty``."""
    binance = F.col("exchange_name") == "binance"
    return trades.where(~binance | F.col("quote_qty").isNotNull()).withColumn(
        "usd", F.when(binance, F.col("quote_qty")).otherwise(F.col("qty"))
    )


def taker_volume_bars_usd(trades: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Taker volume bars in quote currency rather than raw quantity."""
    return taker_volume_bars(usd_measure(trades), keys, measure="usd")


def positional_bars_from_sums(sums: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Pair the i-th minute of the zero-filled buy series with the i-th of the sell series.

    Row ``i`` is labelled with the first buy minute plus ``i`` minutes and runs to the shorter
    series' length. Each sparse row expands into its stretch of minutes; a minute inside the buy
    series contributes its buy value at its index there, a minute inside the sell series its
    sell value at its own index; one aggregation on ``(key, i)`` pairs them.
    """
    minute = F.lit(MICROS_PER_MINUTE)
    gaps = with_gaps(sums, keys).where(F.col("fb_us").isNotNull() & F.col("fs_us").isNotNull())
    last_i = F.least(
        (F.col("lb_us") - F.col("fb_us")) / minute, (F.col("ls_us") - F.col("fs_us")) / minute
    ).cast("bigint")
    framed = gaps.withColumn("last_i", last_i)
    span = F.col("last_i") * minute
    start = F.greatest(F.col("m_us"), F.least("fb_us", "fs_us"))
    end = F.least(_run_end(), F.greatest("fb_us", "fs_us") + span)
    minutes = expand_minutes(
        framed, [*keys, "fb_us", "fs_us", "last_i", "m_us", "buy", "sell"], start, end
    )
    t = F.col("t")
    here = t == F.col("m_us")

    def index_in(first: str) -> Column:
        inside = (t >= F.col(first)) & (t <= F.col(first) + span)
        return F.when(inside, ((t - F.col(first)) / minute).cast("bigint"))

    def value(col: str) -> Column:
        return F.when(here, F.coalesce(F.col(col), _zero())).otherwise(_zero())

    null_amount = F.lit(None).cast("decimal(38,8)")
    both = F.array(
        F.struct(index_in("fb_us").alias("i"), value("buy").alias("b"), null_amount.alias("s")),
        F.struct(index_in("fs_us").alias("i"), null_amount.alias("b"), value("sell").alias("s")),
    )
    parts = minutes.select(*keys, "fb_us", F.explode(both).alias("p")).where(F.col("p.i").isNotNull())
    rows = parts.groupBy(*keys, "fb_us", F.col("p.i").alias("i")).agg(
        F.sum("p.b").alias("buy"), F.sum("p.s").alias("sell")
    )
    return rows.select(
        *keys,
        ntz_from_micros(F.col("fb_us") + F.col("i") * minute).alias("timestamp"),
        F.coalesce(F.col("buy"), _zero()).cast("double").alias("taker_buy_volume"),
        F.coalesce(F.col("sell"), _zero()).cast("double").alias("taker_sell_volume"),
    )


def taker_volume_bars_positional(
    trades: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Buy and sell series paired by position, as the original pipeline aligned them."""
    return positional_bars_from_sums(side_sums(trades, keys), keys)


def minute_price_candles(trades: DataFrame) -> DataFrame:
    """Open, high, low and close price of every minute with priced trades.

    Open and close follow the exact trade time; ties go to the smallest and greatest message id.
    """
    at = F.struct("event_time", "msg_id", "price")
    return (
        trades.where(F.col("price").isNotNull())
        .groupBy("exchange_name", "symbol", minute_of(F.col("time_kst")).alias("timestamp"))
        .agg(
            F.min(at)["price"].alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(at)["price"].alias("close"),
            F.count("*").alias("trades"),
        )
    )

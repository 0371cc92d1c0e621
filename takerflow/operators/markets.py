"""What taker volume says about a market: USD totals per coin, one-sidedness, and lead over price.

All functions take distinct typed trades, except ``seen_per_bar``, which judges bars made from polls.
Running volumes of a pair never pass through one task trade by trade: they are added up per minute
first, and a pair's window holds one row per minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takerflow.functions.sides import BUY, SELL
from takerflow.functions.times import (
    KST_OFFSET_MICROS,
    MICROS_PER_MINUTE,
    floor_micros,
    minute_of,
    ntz_micros,
)
from takerflow.operators.bars import expand_minutes
from takerflow.session import ensure_checkpoint_dir

PAIR = ("exchange_name", "symbol")
#: Room for running totals of amounts that still leaves sums and small multiples exact.
TOTAL = "decimal(34,8)"
#: USD values from here on are added up as doubles, all others exactly.
EXACT_BELOW = 1e12
BUCKETS = 100
TOXICITY_BUCKETS = 50
LAGS = 10
#: Values closer together than this count as constant, and have no correlation.
CONSTANT_WITHIN = 1e-12


def coin(symbol: Column) -> Column:
    """The coin a USD or USDT symbol trades, ``BTC`` for ``XBT``; null for other symbols."""
    name = F.when(symbol.endswith("USD") | symbol.endswith("USDT"), F.regexp_replace(symbol, "USDT?$", ""))
    return F.when(name == "XBT", F.lit("BTC")).otherwise(name)


def market_taker_volume_usd(trades: DataFrame) -> DataFrame:
    """Taker buying and selling of each coin over all exchanges, in USD per Korean minute.

    Binance reports the quote amount; Bybit's USDT symbols trade in coins, so size times price
    counts; all other symbols trade in contracts of one USD. Trades without a value are left out.
    """
    linear = (F.col("exchange_name") == "bybit") & F.col("symbol").endswith("USDT")
    binance = F.col("exchange_name") == "binance"
    plain = F.when(binance, F.col("quote_qty")).when(~linear, F.col("qty"))
    product = F.col("qty").try_cast("decimal(18,8)") * F.col("price").try_cast("decimal(19,8)")
    exact = F.when(linear, product).otherwise(plain.cast("decimal(38,16)"))
    rough = F.when(linear, F.col("qty").cast("double") * F.col("price").cast("double")).otherwise(plain.cast("double"))
    valued = trades.select(
        coin(F.col("symbol")).alias("coin"),
        minute_of(F.col("time_kst")).alias("timestamp"),
        "exchange_name",
        "side",
        F.when(exact < EXACT_BELOW, exact).alias("exact"),
        rough.alias("rough"),
    ).where("coin is not null and rough is not null")

    def total(side: str) -> Column:
        own = F.col("side") == side
        parts = (
            F.sum(F.when(own, F.col("exact"))).cast("double"),
            F.sum(F.when(own & F.col("exact").isNull(), F.col("rough"))),
        )
        return sum((F.coalesce(part, F.lit(0.0)) for part in parts), F.lit(0.0))

    return valued.groupBy("coin", "timestamp").agg(
        total(BUY).alias("taker_buy_usd"),
        total(SELL).alias("taker_sell_usd"),
        F.size(F.collect_set("exchange_name")).cast("bigint").alias("exchanges"),
    )


def order_flow_toxicity(trades: DataFrame) -> DataFrame:
    """How one-sided takers are, over buckets of equal volume, per exchange and symbol.

    A pair's trades line up by time and message id, each as long as its size. The line is cut into 100
    equal buckets, and trades across a border are split. ``toxicity`` averages the share by which one
    side outweighs the other over a bucket and the 49 before it. Pairs too small to cut have no rows.
    """
    line = trades.where("qty > 0").select(
        *PAIR, "event_time", "msg_id", "side", "qty",
        floor_micros(F.unix_micros("event_time"), MICROS_PER_MINUTE).alias("minute"),
    )
    by_minute = Window.partitionBy(*PAIR).orderBy("minute")
    before = F.sum("qty").over(by_minute.rowsBetween(Window.unboundedPreceding, -1))
    whole = F.sum("qty").over(Window.partitionBy(*PAIR)).cast(TOTAL)
    in_hundredths = whole - whole % F.lit("0.000001").cast("decimal(6,6)")
    minutes = (
        line.groupBy(*PAIR, "minute").agg(F.sum("qty").cast("decimal(38,8)").alias("qty"))
        .select(
            *PAIR, "minute",
            F.coalesce(before.cast(TOTAL), F.lit(0).cast(TOTAL)).alias("before"),
            (in_hundredths / F.lit(BUCKETS)).cast("decimal(30,8)").alias("size"),
        )
        .where("size > 0")
    )
    in_minute = Window.partitionBy(*PAIR, "minute").orderBy("event_time", "msg_id")
    end = F.sum("qty").over(in_minute.rowsBetween(Window.unboundedPreceding, 0)).cast(TOTAL)
    placed = (
        line.withColumn("end", end)
        .join(minutes, [*PAIR, "minute"])
        .withColumn("end", (F.col("before") + F.col("end")).cast(TOTAL))
        .withColumn("start", (F.col("end") - F.col("qty")).cast(TOTAL))
    )
    first = F.expr("start div size") + 1
    last = F.expr("(end + size - cast('0.00000001' as decimal(8,8))) div size")
    border = F.col("size") * F.col("bucket").cast("decimal(3,0)")
    parts = (
        placed.withColumn("first", first)
        .where(F.col("first") <= BUCKETS)
        .withColumn("bucket", F.explode(F.sequence("first", F.least(last, F.lit(BUCKETS)))))
        .withColumn("border", border.cast(TOTAL))
        .withColumn("part", (F.least("end", "border") - F.greatest("start", (F.col("border") - F.col("size")).cast(TOTAL))).cast(TOTAL))
    )
    zero = F.lit(0).cast(TOTAL)
    buckets = parts.groupBy(*PAIR, F.col("bucket").cast("int").alias("bucket"), "size").agg(
        F.min(F.when(F.col("end") >= F.col("border"), F.col("event_time"))).alias("end_time"),
        F.coalesce(F.sum(F.when(F.col("side") == BUY, F.col("part"))).cast(TOTAL), zero).alias("buy"),
        F.coalesce(F.sum(F.when(F.col("side") == SELL, F.col("part"))).cast(TOTAL), zero).alias("sell"),
    )
    recent = Window.partitionBy(*PAIR).orderBy("bucket").rowsBetween(1 - TOXICITY_BUCKETS, 0)
    uneven = F.sum(F.abs(F.col("buy") - F.col("sell")).cast("decimal(28,8)")).over(recent).cast("double")
    toxicity = uneven / (F.col("size").cast("double") * TOXICITY_BUCKETS)
    return buckets.select(
        *PAIR, "bucket", "end_time",
        F.col("buy").cast("double").alias("taker_buy_volume"),
        F.col("sell").cast("double").alias("taker_sell_volume"),
        F.when(F.col("bucket") >= TOXICITY_BUCKETS, toxicity).alias("toxicity"),
    )


def taker_imbalance_lead(trades: DataFrame) -> DataFrame:
    """Correlation of a minute's taker imbalance with the price change 1 to 10 minutes later.

    Imbalance is (buy - sell) / (buy + sell). Only minutes with priced trades at both ends count;
    missing minutes are skipped, never filled. The correlation is null where either side is constant.
    """
    close = F.max(F.when(F.col("price").isNotNull(), F.struct("event_time", "msg_id", "price")))["price"]
    buy, sell = (
        F.coalesce(F.sum(F.when(F.col("side") == side, F.col("qty"))).cast("double"), F.lit(0.0)) for side in (BUY, SELL)
    )
    minutes = (
        trades.groupBy(*PAIR, minute_of(F.col("time_kst")).alias("timestamp"))
        .agg(buy.alias("buy"), sell.alias("sell"), close.cast("double").alias("close"))
        .where("close is not null")
        .withColumn("us", ntz_micros(F.col("timestamp")))
    )
    # At most ten later minutes exist within reach of each minute.
    later = Window.partitionBy(*PAIR).orderBy("us").rangeBetween(MICROS_PER_MINUTE, LAGS * MICROS_PER_MINUTE)
    ahead = minutes.withColumn("later", F.collect_list(F.struct("us", "close")).over(later))
    pairs = (
        ahead.where("buy + sell > 0 and close > 0")
        .select(*PAIR, "us", "close", ((F.col("buy") - F.col("sell")) / (F.col("buy") + F.col("sell"))).alias("imbalance"),
                F.explode("later").alias("to"))
        .select(
            *PAIR, "imbalance",
            ((F.col("to.us") - F.col("us")) / MICROS_PER_MINUTE).cast("int").alias("lag"),
            (F.col("to.close") / F.col("close") - 1).alias("change"),
        )
    )
    constant = F.lit(False)
    for value in ("imbalance", "change"):
        constant = constant | (F.max(value) - F.min(value) <= CONSTANT_WITHIN)
    spread = F.stddev_pop("imbalance") * F.stddev_pop("change")
    return pairs.groupBy(*PAIR, "lag").agg(
        F.count("*").alias("observations"),
        F.when(~constant, F.try_divide(F.covar_pop("imbalance", "change"), spread)).alias("correlation"),
    )


def seen_stretches(polls: DataFrame, trades: DataFrame) -> DataFrame:
    """The stretches of time (``start`` to ``end``, Korean micros) that a pair's polls saw, joined up.

    A response holds the latest trades, so a poll sees from its earliest trade up to its own time.
    """
    earliest = trades.groupBy("poll_id").agg(F.min("event_time").alias("earliest"))
    offset = F.lit(KST_OFFSET_MICROS)
    seen = polls.select("poll_id", *PAIR, "polled_at").join(earliest, "poll_id").select(
        *PAIR,
        (F.unix_micros("earliest") + offset).alias("start"),
        (F.unix_micros("polled_at") + offset).alias("end"),
    ).where("start < end")
    in_order = Window.partitionBy(*PAIR).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("start") > reached), 1).otherwise(0)
    stretches = seen.withColumn("opens", opens).withColumn("stretch", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return stretches.groupBy(*PAIR, "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def seen_per_bar(bars: DataFrame, stretches: DataFrame) -> DataFrame:
    """Bars with ``seen_ms``, the milliseconds of their minute that lie in the stretches of their pair.

    The bars are written once, since their span bounds the minutes that a long stretch expands into.
    """
    ensure_checkpoint_dir(bars.sparkSession)
    bars = bars.checkpoint()
    minute = F.lit(MICROS_PER_MINUTE)
    at = ntz_micros(F.col("timestamp"))
    spans = bars.groupBy(*PAIR).agg(F.min(at).alias("lo"), (F.max(at) + minute).alias("hi"))
    clipped = stretches.join(spans, list(PAIR)).select(
        *PAIR, F.greatest("start", "lo").alias("start"), F.least("end", "hi").alias("end")
    ).where("start < end")
    minutes = expand_minutes(
        clipped, [*PAIR, "start", "end"],
        floor_micros(F.col("start"), MICROS_PER_MINUTE), floor_micros(F.col("end") - 1, MICROS_PER_MINUTE),
    )
    overlap = F.least(F.col("end"), F.col("t") + minute) - F.greatest("start", "t")
    seen = minutes.groupBy(*PAIR, "t").agg(F.sum(overlap).alias("us"))
    return bars.withColumn("t", at).join(seen, [*PAIR, "t"], "left").select(
        *bars.columns, F.floor(F.coalesce(F.col("us"), F.lit(0)) / 1000).cast("bigint").alias("seen_ms")
    )

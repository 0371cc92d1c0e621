"""Landed trade messages: validation, typing, quarantine and trade-level dedup.

A landed message may be replayed under the same ``msg_id`` (identical copies) and a trade may be
redelivered under a new ``msg_id``. Messages are first typed column-wise (no per-row Python), then
split into valid trades and rejects, then merged per trade key with one hash shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.functions.amounts import parse_amount
from takerflow.functions.sides import taker_side
from takerflow.functions.times import kst_second, parse_epoch_millis, parse_iso_utc, utc_second
from takerflow.schemas import EXCHANGE_CODES, VENUES

FEED_TRADE_COLUMNS = (
    "msg_id",
    "exchange_name",
    "symbol",
    "trade_id",
    "event_time",
    "time_kst",
    "side",
    "qty",
    "price",
    "quote_qty",
    "received_at",
)
REJECT_COLUMNS = (
    "msg_id",
    "exchange_name",
    "symbol",
    "trade_id",
    "trade_time",
    "side",
    "is_buyer_maker",
    "qty",
    "reason",
)
# Trade key columns used when a venue sends no trade id (BitMEX).
FALLBACK_KEY = ("event_time", "side", "qty", "price")


def feed_event_time(exchange_name: Column, trade_time: Column) -> Column:
    """Trade instant under the venue's time format, null when it does not parse."""
    return F.when(exchange_name == "binance", parse_epoch_millis(trade_time)).when(
        exchange_name.isin("bitmex", "bybit"), parse_iso_utc(trade_time)
    )


def type_feed(feed: DataFrame) -> DataFrame:
    """Add typed columns to raw messages: times, taker side, exact amounts and a reject reason."""
    ex = F.col("exchange_name")
    typed = feed.select(
        "*",
        feed_event_time(ex, F.col("trade_time")).alias("event_time"),
        taker_side(ex, F.col("side"), F.col("is_buyer_maker")).alias("taker_side"),
        parse_amount(F.col("qty")).alias("qty_dec"),
        parse_amount(F.col("price")).alias("price_dec"),
        parse_amount(F.col("quote_qty")).alias("quote_qty_dec"),
    )
    reason = (
        F.when(~ex.isin(*VENUES) | ex.isNull(), F.lit("bad_exchange"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(F.col("taker_side").isNull(), F.lit("bad_side"))
        .when(F.col("qty_dec").isNull(), F.lit("bad_qty"))
    )
    return typed.withColumn("reason", reason)


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per ``msg_id``; equal ids are identical copies, so any copy will do."""
    return feed.dropDuplicates(["msg_id"])


def valid_feed_trades(typed: DataFrame) -> DataFrame:
    """Canonical trade rows of valid typed messages (replayed copies not yet merged)."""
    return typed.where(F.col("reason").isNull()).select(
        "msg_id",
        "exchange_name",
        "symbol",
        "trade_id",
        "event_time",
        kst_second(F.col("event_time")).alias("time_kst"),
        F.col("taker_side").alias("side"),
        F.col("qty_dec").alias("qty"),
        F.col("price_dec").alias("price"),
        F.when(F.col("exchange_name") == "binance", F.col("quote_qty_dec")).alias("quote_qty"),
        "received_at",
    )


def normalize_feed_trades(feed: DataFrame) -> DataFrame:
    """One canonical typed trade per distinct valid message."""
    return valid_feed_trades(type_feed(distinct_messages(feed)))


def rejected_feed_trades(feed: DataFrame) -> DataFrame:
    """One row per distinct invalid message, raw columns unchanged, with its first failing check."""
    rejected = type_feed(feed).where(F.col("reason").isNotNull())
    return distinct_messages(rejected.select(*REJECT_COLUMNS))


def classify_taker_side(feed: DataFrame) -> DataFrame:
    return distinct_messages(feed).select(
        "msg_id",
        "exchange_name",
        taker_side(F.col("exchange_name"), F.col("side"), F.col("is_buyer_maker")).alias(
            "taker_side"
        ),
    )


def parse_trade_times(feed: DataFrame) -> DataFrame:
    event_time = feed_event_time(F.col("exchange_name"), F.col("trade_time"))
    return (
        distinct_messages(feed)
        .select("msg_id", "exchange_name", event_time.alias("event_time"))
        .select(
            "msg_id",
            "exchange_name",
            "event_time",
            utc_second(F.col("event_time")).alias("time_utc"),
            kst_second(F.col("event_time")).alias("time_kst"),
        )
    )


def parse_trade_amounts(feed: DataFrame) -> DataFrame:
    return distinct_messages(feed).select(
        "msg_id",
        parse_amount(F.col("qty")).alias("qty"),
        parse_amount(F.col("price")).alias("price"),
        parse_amount(F.col("quote_qty")).alias("quote_qty"),
    )


def trade_key_columns(trades: DataFrame) -> list[Column]:
    """Trade identity: the venue id when present, else time, side and amounts (nulls equal)."""
    no_id = F.col("trade_id").isNull()
    return [
        F.col("exchange_name").alias("k_exchange"),
        F.col("symbol").alias("k_symbol"),
        F.col("trade_id").alias("k_trade_id"),
        *[F.when(no_id, F.col(c)).alias(f"k_{c}") for c in FALLBACK_KEY],
    ]


def dedup_trades(
    trades: DataFrame, order: tuple[str, ...], payload: tuple[str, ...], count_col: str
) -> DataFrame:
    """Merge rows sharing a trade key, keeping the first row by ``order``.

    ``copies`` counts the distinct ``count_col`` values merged into each trade. Any input column
    named ``k_*`` further splits the key (such as a polling run).

    Exactly one shuffle, hash-partitioned on the trade key. The key is fine-grained (a venue id
    or an exact instant), so a busy symbol spreads over many partitions. Because the rows are
    already clustered by the key, the distinct count of copies needs no second shuffle.
    """
    keyed = trades.select(*trade_key_columns(trades), "*")
    key_cols = [c for c in keyed.columns if c.startswith("k_")]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))
    copies = F.count_distinct(F.col(count_col)).alias("copies")
    return keyed.repartition(*key_cols).groupBy(*key_cols).agg(first.alias("first"), copies)


def dedup_feed_trades(feed: DataFrame, columns: tuple[str, ...] = FEED_TRADE_COLUMNS) -> DataFrame:
    """One row per distinct trade: the earliest-received valid message, with its copy count.

    ``columns`` narrows what each trade carries through the shuffle (bars need five columns,
    not eleven); the choice of message per trade does not depend on it.
    """
    valid = valid_feed_trades(type_feed(feed))
    order = ("received_at", "msg_id")
    payload = tuple(c for c in columns if c not in order)
    merged = dedup_trades(valid, order, payload, "msg_id")
    return merged.select(
        *[F.col(f"first.{c}").alias(c) for c in columns],
        F.col("copies").cast("int").alias("copies"),
    )


def with_exchange_code(trades: DataFrame) -> DataFrame:
    """Tag trades with their venue's two-digit code (``exch_id``); unknown venues get null."""
    code = F.lit(None).cast("string")
    for venue, value in reversed(EXCHANGE_CODES.items()):
        code = F.when(F.col("exchange_name") == venue, F.lit(value)).otherwise(code)
    return trades.withColumn("exch_id", code)

"""Declared schemas of the landed tables and of the frames the jobs produce.

Every read names its schema; nothing is inferred. Amounts are exact ``decimal(28,8)`` while
trades are processed and become ``double`` only in bar outputs. ``timestamp`` columns are
instants; ``timestamp_ntz`` columns are Korean wall-clock time (UTC+9).
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(28, 8)

# The venues the pipeline understands, by their exact lower-case names.
VENUES = ("binance", "bitmex", "bybit")
# The routing name that stands for every venue in range requests.
ALL_EXCHANGES = "all_exchange"
# Two-digit exchange codes tagged on trades, by venue name.
EXCHANGE_CODES = {"binance": "01", "bitmex": "02", "bybit": "03"}

TRADE_FEED = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("exchange_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_id", T.StringType()),
        T.StructField("trade_time", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("is_buyer_maker", T.BooleanType()),
        T.StructField("qty", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("quote_qty", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TRADE_POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("exchange_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

BAR_LOADS = T.StructType(
    [
        T.StructField("exchange_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("taker_buy_volume", T.DoubleType()),
        T.StructField("taker_sell_volume", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

BAR_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("from_ts", T.LongType()),
        T.StructField("to_ts", T.LongType()),
        T.StructField("row_limit", T.IntegerType()),
    ]
)

EXCHANGES = T.StructType(
    [
        T.StructField("exchange_id", T.IntegerType()),
        T.StructField("exchange_name", T.StringType()),
    ]
)

TABLES = {
    "trade_feed": TRADE_FEED,
    "trade_polls": TRADE_POLLS,
    "bar_loads": BAR_LOADS,
    "bar_requests": BAR_REQUESTS,
    "exchanges": EXCHANGES,
}

# Canonical typed trade, shared by the feed and the poll paths.
TRADE_COLUMNS = (
    "exchange_name",
    "symbol",
    "trade_id",
    "event_time",
    "time_kst",
    "side",
    "qty",
    "price",
    "quote_qty",
)

BAR_COLUMNS = ("exchange_name", "symbol", "timestamp", "taker_buy_volume", "taker_sell_volume")
STORED_BAR_COLUMNS = BAR_COLUMNS + ("created_at",)
# The identity of one stored minute.
BAR_KEY = ("exchange_name", "symbol", "timestamp")

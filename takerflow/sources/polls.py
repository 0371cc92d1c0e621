"""Landed REST poll responses: payload classes and per-venue trade rows.

Each poll row holds one response body as text. A body is classified first (one complete JSON
value? an array, or an object with a ``result`` array?) and its elements counted. Usable bodies
are then read with ``from_json`` into the venue's declared element schema, whose leaf fields are
``variant``: JSON numbers stay exact (``0.00001`` stays a decimal, not a double) until they are
typed by the same rules as the trade stream. Nothing runs per row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.functions.amounts import parse_amount
from takerflow.functions.times import (
    from_epoch_millis,
    kst_second,
    parse_epoch_millis,
    parse_iso_utc,
    utc_second,
)
from takerflow.schemas import AMOUNT

# Declared element schema per venue: the fields the pipeline reads, each kept as a JSON value.
BINANCE_ELEMENT = "struct<id:variant,price:variant,qty:variant,quoteQty:variant,time:variant,isBuyerMaker:variant>"
BITMEX_ELEMENT = "struct<timestamp:variant,symbol:variant,side:variant,size:variant,price:variant,tickDirection:variant>"
BYBIT_ELEMENT = "struct<id:variant,symbol:variant,price:variant,qty:variant,side:variant,time:variant>"
# Where the trade array sits in each venue's body.
TRADE_ARRAY_PATH = {"binance": "$", "bitmex": "$", "bybit": "$.result"}

PAYLOAD_CLASSES = ("trades", "empty", "error", "malformed", "missing")
POLL_COLUMNS = ("poll_id", "exchange_name", "symbol", "polled_at")
JSON_SPACE = " \t\r\n"

UNION_COLUMNS = (
    "poll_id",
    "position",
    "exchange_name",
    "symbol",
    "trade_id",
    "side",
    "is_buyer_maker",
    "qty",
    "price",
    "quote_qty",
    "tick_direction",
    "event_time",
    "time_utc",
    "time_kst",
)


def _stripped(body: Column) -> Column:
    return F.trim(body, F.lit(JSON_SPACE))


def is_one_value(text: Column) -> Column:
    """Whether a text is exactly one complete JSON value.

    The parser ignores what follows a value. Inside an array and inside an object, anything but
    one value breaks at least one of the two.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return in_array.isNotNull() & in_object.isNotNull()


def element_count(text: Column, exchange_name: Column) -> Column:
    """Length of the venue's trade array, null when the body holds none.

    Binance and BitMEX bodies must be arrays, Bybit bodies objects with a ``result`` array.
    """
    first = F.substring(text, 1, 1)
    bybit = F.when(first == "{", F.json_array_length(F.get_json_object(text, "$.result")))
    listed = F.when(first == "[", F.json_array_length(text))
    return F.when(exchange_name == "bybit", bybit).otherwise(listed)


def classify_poll_payloads(polls: DataFrame) -> DataFrame:
    """Sort each response into trades, empty, error, malformed or missing, before reading trades.

    The HTTP status is ignored: a status-200 Bybit object with a null result is an error.
    """
    text = _stripped(F.col("body"))
    typed = polls.select(
        *POLL_COLUMNS,
        "body",
        text.alias("text"),
        is_one_value(text).alias("well_formed"),
    ).withColumn("n", element_count(F.col("text"), F.col("exchange_name")))
    payload_class = (
        F.when(F.col("body").isNull(), F.lit("missing"))
        .when(~F.col("well_formed"), F.lit("malformed"))
        .when(F.col("n").isNull(), F.lit("error"))
        .when(F.col("n") > 0, F.lit("trades"))
        .otherwise(F.lit("empty"))
    )
    return typed.select(
        *POLL_COLUMNS,
        "body",
        "text",
        payload_class.alias("payload_class"),
        F.when(payload_class == "trades", F.col("n")).otherwise(F.lit(0)).cast("int").alias("n_elements"),
    )


def payload_classes(polls: DataFrame) -> DataFrame:
    return classify_poll_payloads(polls).select(*POLL_COLUMNS, "payload_class", "n_elements")


def _elements(classified: DataFrame, venue: str, schema: str) -> DataFrame:
    """One row per trade element of the venue's usable polls, fields typed as ``variant``.

    ``from_json`` reads the array straight into the venue's declared element schema, keeping
    JSON numbers exact. An array holding a non-object element cannot take that schema; only such
    bodies go through the element-by-element path, where a non-object element has no fields.
    """
    # Only the venue test is a filter (it reaches the scan); the payload test stays a projection,
    # so Catalyst cannot push the JSON checks below the redistribution into the scan task.
    usable = classified.where(F.col("exchange_name") == venue)
    path = TRADE_ARRAY_PATH[venue]
    text = F.col("text")
    if path == "$":
        direct = F.from_json(text, f"array<{schema}>")
    else:
        direct = F.from_json(text, f"struct<result:array<{schema}>>").getField("result")
    one_by_one = F.transform(
        F.try_variant_get(F.try_parse_json(text), path, "array<variant>"),
        lambda e: F.try_variant_get(e, "$", schema),
    )
    trades = F.col("payload_class") == "trades"
    read = usable.select(
        *POLL_COLUMNS, "text", F.when(trades, direct).alias("direct"), trades.alias("usable")
    )
    fields = F.when(F.col("direct").isNotNull(), F.col("direct")).when(F.col("usable"), one_by_one)
    return read.select(*POLL_COLUMNS, F.posexplode(fields).alias("position", "f"))


def element_text(exchange_name: Column, text: Column, position: Column) -> Column:
    """The JSON text of one element of a body's trade array."""
    array_path = F.when(exchange_name == "bybit", F.lit(TRADE_ARRAY_PATH["bybit"])).otherwise(F.lit("$"))
    path = F.concat(array_path, F.lit("["), position.cast("string"), F.lit("]"))
    return F.call_function("get_json_object", text, path)


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _amount(v: Column) -> Column:
    """Exact amount from plain decimal text or from a JSON number, exponents included."""
    number = _json_type(v).rlike("^(DECIMAL|DOUBLE|FLOAT)") & (F.try_variant_get(v, "$", "double") >= 0)
    return F.coalesce(parse_amount(_text(v)), F.when(number, F.try_variant_get(v, "$", AMOUNT.simpleString())))


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _epoch_millis(v: Column) -> Column:
    """Epoch milliseconds from a JSON integer or a string of digits; null otherwise."""
    kind = _json_type(v)
    as_int = F.try_variant_get(v, "$", "bigint")
    integer = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    return F.when(integer, from_epoch_millis(as_int)).when(
        kind == "STRING", parse_epoch_millis(_text(v))
    )


def _boolean(v: Column) -> Column:
    return F.when(_json_type(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def _digits(v: Column) -> Column:
    text = _text(v)
    return F.when(text.rlike(r"^[0-9]+$"), text)


def _times(event_time: Column) -> list[Column]:
    return [
        event_time.alias("event_time"),
        utc_second(event_time).alias("time_utc"),
        kst_second(event_time).alias("time_kst"),
    ]


def parse_binance(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Binance trade elements: typed id, amounts, maker flag and times."""
    e = _elements(classified, "binance", BINANCE_ELEMENT)
    event_time = _epoch_millis(F.col("f.time"))
    return e.select(
        "poll_id",
        "position",
        "symbol",
        _digits(F.col("f.id")).alias("trade_id"),
        _amount(F.col("f.price")).alias("price"),
        _amount(F.col("f.qty")).alias("qty"),
        _amount(F.col("f.quoteQty")).alias("quote_qty"),
        _boolean(F.col("f.isBuyerMaker")).alias("is_buyer_maker"),
        *_times(event_time),
        *keep,
    )


def parse_bitmex(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """BitMEX trade elements: every field but the raw timestamp, with UTC and Korean times."""
    e = _elements(classified, "bitmex", BITMEX_ELEMENT)
    event_time = parse_iso_utc(_text(F.col("f.timestamp")))
    return e.select(
        "poll_id",
        "position",
        _text(F.col("f.symbol")).alias("symbol"),
        _text(F.col("f.side")).alias("side"),
        _amount(F.col("f.size")).alias("size"),
        _amount(F.col("f.price")).alias("price"),
        _text(F.col("f.tickDirection")).alias("tick_direction"),
        *_times(event_time),
        *keep,
    )


def parse_bybit(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bybit trade elements from the ``result`` list, envelope fields dropped."""
    e = _elements(classified, "bybit", BYBIT_ELEMENT)
    event_time = parse_iso_utc(_text(F.col("f.time")))
    return e.select(
        "poll_id",
        "position",
        _text(F.col("f.symbol")).alias("symbol"),
        _text(F.col("f.id")).alias("trade_id"),
        _text(F.col("f.side")).alias("side"),
        _amount(F.col("f.qty")).alias("qty"),
        _amount(F.col("f.price")).alias("price"),
        *_times(event_time),
        *keep,
    )


def union_poll_trades(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The three venues' element rows stacked by column name; absent columns are null."""
    binance = parse_binance(classified, keep).withColumn("exchange_name", F.lit("binance"))
    bitmex = (
        parse_bitmex(classified, keep)
        .withColumnRenamed("size", "qty")
        .withColumn("exchange_name", F.lit("bitmex"))
    )
    bybit = parse_bybit(classified, keep).withColumn("exchange_name", F.lit("bybit"))
    stacked = binance.unionByName(bitmex, allowMissingColumns=True).unionByName(
        bybit, allowMissingColumns=True
    )
    return stacked.select(*UNION_COLUMNS, *keep)


def read_response_files(spark, path: str, exchange_name: str, symbol: str) -> DataFrame:
    """Landed response files (one whole response per file) as rows of the polls table.

    The poll id is a hash of the file's path and the poll time its modification time, so a file
    landed twice under the same name is one poll; the HTTP status is unknown (null).
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    return files.select(
        F.xxhash64("file_path").alias("poll_id"),
        F.lit(exchange_name).alias("exchange_name"),
        F.lit(symbol).alias("symbol"),
        F.col("modified_at").alias("polled_at"),
        F.lit(None).cast("int").alias("http_status"),
        "body",
    )

"""The bar store: stored one-minute bars, one row per minute per load, and its latest-wins view.

A load is every row appended with one ``created_at`` stamp. Loads overlap, so a minute may hold
several versions; readers resolve them with :func:`latest_bars`. Every operator here is keyed by
``(exchange_name, symbol, timestamp)``, so each shuffles once on the bar key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takerflow.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    minute_of,
    ntz_literal,
    ntz_micros,
    truncate_ntz,
)
from takerflow.schemas import ALL_EXCHANGES, BAR_KEY, STORED_BAR_COLUMNS, VENUES

LOAD_KEY = ("exchange_name", "symbol", "created_at")


def version_order() -> list:
    """Newest load first; among equal stamps the greater buy, then sell volume; nulls lowest."""
    return [
        F.col("created_at").desc(),
        F.col("taker_buy_volume").desc_nulls_last(),
        F.col("taker_sell_volume").desc_nulls_last(),
    ]


def latest_bars(stored: DataFrame) -> DataFrame:
    """One row per bar key: the row of the newest load (planned as a window group limit)."""
    w = Window.partitionBy(*BAR_KEY).orderBy(*version_order())
    return (
        stored.select(*STORED_BAR_COLUMNS)
        .withColumn("_version", F.row_number().over(w))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def duplicated_minutes(stored: DataFrame) -> DataFrame:
    """Stored minutes holding more than one row, with their row counts."""
    return (
        stored.groupBy(*BAR_KEY)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )


def duplicated_minute_rows(stored: DataFrame) -> DataFrame:
    """Every stored row of a minute that has more than one row, unchanged."""
    w = Window.partitionBy(*BAR_KEY)
    return (
        stored.select(*STORED_BAR_COLUMNS)
        .withColumn("_rows", F.count(F.lit(1)).over(w))
        .where(F.col("_rows") > 1)
        .drop("_rows")
    )


def newest_load_per_minute(stored: DataFrame) -> DataFrame:
    return (
        stored.groupBy(*BAR_KEY)
        .agg(F.count(F.lit(1)).alias("_rows"), F.max("created_at").alias("max_created_at"))
        .where(F.col("_rows") > 1)
        .drop("_rows")
    )


def superseded_bar_rows(stored: DataFrame) -> DataFrame:
    """Per minute, each distinct load stamp older than the minute's newest stamp."""
    w = Window.partitionBy(*BAR_KEY)
    return (
        stored.select(*BAR_KEY, "created_at")
        .withColumn("_newest", F.max("created_at").over(w))
        .where(F.col("created_at") < F.col("_newest"))
        .select(*BAR_KEY, "created_at")
        .distinct()
    )


def distinct_bar_union(stored: DataFrame) -> DataFrame:
    """All stored rows with exact repeats removed (nulls equal)."""
    return stored.select(*STORED_BAR_COLUMNS).distinct()


def bars_for_exchange(stored: DataFrame, name: str) -> DataFrame:
    """Rows of one venue, or every row for ``all_exchange``; any other name is an error."""
    if name == ALL_EXCHANGES:
        return stored.select(*STORED_BAR_COLUMNS)
    if name not in VENUES:
        raise ValueError(f"unknown exchange {name!r}; expected one of {VENUES + (ALL_EXCHANGES,)}")
    return stored.where(F.col("exchange_name") == name).select(*STORED_BAR_COLUMNS)


def bars_with_exchange_id(stored: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Attach the numeric venue id; rows without a matching venue keep a null id."""
    dim = exchanges.select("exchange_id", "exchange_name")
    joined = stored.join(dim, "exchange_name", "left")
    return joined.select("exchange_id", *STORED_BAR_COLUMNS)


def bar_load_summary(stored: DataFrame) -> DataFrame:
    """Per load: rows, distinct minutes, span, rows with a null volume, minutes still current."""
    rows = stored.select(*STORED_BAR_COLUMNS)
    null_row = F.col("taker_buy_volume").isNull() | F.col("taker_sell_volume").isNull()
    per_load = rows.groupBy(*LOAD_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("timestamp").alias("minutes"),
        F.min("timestamp").alias("first_minute"),
        F.max("timestamp").alias("last_minute"),
        F.sum(F.when(null_row, 1).otherwise(0)).cast("bigint").alias("null_rows"),
    )
    current = latest_bars(rows).groupBy(*LOAD_KEY).agg(
        F.count(F.lit(1)).alias("current_minutes")
    )
    return per_load.join(current, list(LOAD_KEY), "left").select(
        *LOAD_KEY,
        "rows",
        "minutes",
        "first_minute",
        "last_minute",
        "null_rows",
        F.coalesce(F.col("current_minutes"), F.lit(0)).cast("bigint").alias("current_minutes"),
    )


def bars_in_range(stored: DataFrame, lo, hi) -> DataFrame:
    """Stored rows whose minute lies in ``[lo, hi]`` (Korean wall clock), both ends included."""
    return stored.where(F.col("timestamp").between(ntz_literal(lo), ntz_literal(hi))).select(*STORED_BAR_COLUMNS)


def volume_by_period(latest: DataFrame) -> DataFrame:
    """Sums of current bars by Korean hour and day; a day adds up its hours.

    Null volumes add nothing; a period in which all are null has none. ``minutes`` counts every
    stored minute.
    """

    def added(rows: DataFrame, unit: str, start: Column, minutes: Column) -> DataFrame:
        return rows.groupBy("exchange_name", "symbol", start.alias("period_start")).agg(
            F.sum("taker_buy_volume").alias("taker_buy_volume"),
            F.sum("taker_sell_volume").alias("taker_sell_volume"),
            F.sum(minutes).alias("minutes"),
        ).select("exchange_name", "symbol", F.lit(unit).alias("unit"), "period_start",
                 "taker_buy_volume", "taker_sell_volume", "minutes")

    hours = added(latest, "hour", truncate_ntz(F.col("timestamp"), 60 * MICROS_PER_MINUTE), F.lit(1))
    days = added(hours, "day", truncate_ntz(F.col("period_start"), MICROS_PER_DAY), F.col("minutes"))
    return hours.union(days)


def minute_after(timestamp: Column, minutes: int = 1) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), timestamp)


def store_gaps(stored: DataFrame, trades: DataFrame) -> DataFrame:
    """Stretches of minutes that a pair's stored series lacks, with the trades that lie in each.

    Stored minutes and minutes with trades are put in one order per pair with a running count of
    trades. The counts at two neighbouring stored minutes tell how many trades lie between them, so
    a gap costs two rows however long it is.
    """
    pair = ("exchange_name", "symbol")
    counts = trades.groupBy(*pair, minute_of(F.col("time_kst")).alias("timestamp")).agg(F.count("*").alias("n"))
    minutes = (
        stored.select(*BAR_KEY, F.lit(True).alias("stored"))
        .unionByName(counts, allowMissingColumns=True)
        .groupBy(*BAR_KEY)
        .agg(F.max("stored").alias("stored"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    )
    in_order = Window.partitionBy(*pair).orderBy("timestamp")
    running = minutes.withColumn("until", F.sum("n").over(in_order)).where("stored")
    steps = running.select(
        *pair,
        minute_after(F.lag("timestamp").over(in_order)).alias("gap_start"),
        minute_after(F.col("timestamp"), -1).alias("gap_end"),
        (F.col("until") - F.col("n") - F.lag("until").over(in_order)).alias("trades"),
    )
    length = (ntz_micros(F.col("gap_end")) - ntz_micros(F.col("gap_start"))) / F.lit(MICROS_PER_MINUTE) + 1
    return steps.where(F.col("gap_start") <= F.col("gap_end")).select(
        *pair, "gap_start", "gap_end", length.cast("bigint").alias("minutes"), F.col("trades").cast("bigint")
    )


def bars_to_repair(view: DataFrame, bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Computed bars of minutes that the store lacks or loaded before all their trades had landed.

    ``view`` holds one row per minute. Only minutes between a pair's first and last stored one count
    as missing. A trade's first arrival decides, so later copies make no minute stale.
    """
    landed = trades.groupBy(
        "exchange_name", "symbol", minute_of(F.col("time_kst")).alias("timestamp")
    ).agg(F.max("received_at").alias("landed"))
    spans = view.groupBy("exchange_name", "symbol").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    known = bars.join(landed, list(BAR_KEY), "left").join(view.select(*BAR_KEY, "created_at"), list(BAR_KEY), "left")
    missing = F.col("created_at").isNull() & F.col("timestamp").between(F.col("first"), F.col("last"))
    return (
        known.join(spans, ["exchange_name", "symbol"])
        .where(missing | (F.col("landed") > F.col("created_at")))
        .select(*BAR_KEY, "taker_buy_volume", "taker_sell_volume")
    )

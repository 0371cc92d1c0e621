"""Range requests against the bar store: bounds, routing and the newest N bars per request.

A request names a venue (or ``all_exchange``), a range in epoch seconds and a row limit. Its
answer is the top ``limit`` stored rows in the range, newest minute first.

Many requests hit the same venue and the same minutes, and a minute can hold many bars, so requests
are never joined with the bars of their range. Instead the bars of each route (a venue, or all of
them) are numbered, newest first:

1. an answer takes bars from the front of each minute only, so a minute keeps its first
   ``MAX_LIMIT`` bars;
2. small counts per minute tell how many of these bars are newer than each minute, and newer than
   each request's upper bound: that is the number at which the request's answer starts;
3. bars are joined by blocks of ``MAX_LIMIT`` numbers, of which an answer touches at most two.

Each request therefore meets at most ``2 * MAX_LIMIT`` bars, however many its range holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takerflow.functions.times import (
    MICROS_PER_MINUTE,
    kst_from_epoch_seconds,
    kst_wall_clock,
    ntz_from_micros,
    ntz_micros,
)
from takerflow.schemas import ALL_EXCHANGES, STORED_BAR_COLUMNS, VENUES
from takerflow.session import ensure_checkpoint_dir

MIN_LIMIT, MAX_LIMIT, DEFAULT_LIMIT = 10, 100, 10
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def request_bounds(requests: DataFrame) -> DataFrame:
    """Validity, Korean wall-clock bounds and effective limit of each request.

    A limit outside 10-100 (or none) becomes 10, not the nearest bound.
    """
    limit = F.col("row_limit")
    return requests.select(
        "request_id",
        "exchange",
        F.col("exchange").isin(*VENUES, ALL_EXCHANGES).alias("valid"),
        kst_from_epoch_seconds(F.col("from_ts")).alias("lo_kst"),
        kst_from_epoch_seconds(F.col("to_ts")).alias("hi_kst"),
        F.when(limit.between(MIN_LIMIT, MAX_LIMIT), limit)
        .otherwise(F.lit(DEFAULT_LIMIT))
        .cast("int")
        .alias("effective_limit"),
    ).withColumn("empty_range", F.col("lo_kst") > F.col("hi_kst"))


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Requests naming no known venue, with the value they gave."""
    return request_bounds(requests).where(~F.col("valid")).select("request_id", "exchange")


def one_exchange_order() -> list[Column]:
    return [
        F.col("timestamp").desc(),
        F.col("symbol").asc(),
        F.col("created_at").desc(),
        F.col("taker_buy_volume").asc_nulls_first(),
        F.col("taker_sell_volume").asc_nulls_first(),
    ]


def all_exchange_order() -> list[Column]:
    return [
        F.col("timestamp").desc(),
        F.col("exchange_name").asc(),
        F.col("symbol").asc(),
        F.col("created_at").desc(),
        F.col("taker_buy_volume").asc_nulls_first(),
        F.col("taker_sell_volume").asc_nulls_first(),
    ]


def prune_to_bounds(rows: DataFrame, bounds: DataFrame) -> DataFrame:
    """Restrict a bar scan to the overall span of the requests, before any join.

    The span is two literals from a one-row aggregate of the requests, so the predicate reaches
    the Parquet scan (row-group statistics, and date partitions of a partitioned store).
    """
    ends = F.min(ntz_micros(F.col("lo_kst"))), F.max(ntz_micros(F.col("hi_kst")))
    lo, hi = bounds.agg(*ends).first()  # as numbers, since a bound may lie past year 9999
    if lo is None:
        return rows.where(F.lit(False))
    lo_lit, hi_lit = ntz_from_micros(F.lit(lo)), ntz_from_micros(F.lit(hi))
    pruned = rows.where(F.col("timestamp").between(lo_lit, hi_lit))
    if "bar_date" in rows.columns:
        pruned = pruned.where(F.col("bar_date").between(F.to_date(lo_lit), F.to_date(hi_lit)))
    return pruned


def _numbers(minutes: DataFrame, requests: DataFrame) -> DataFrame:
    """How many bars of the route are newer than each minute, and than each request's upper bound.

    ``minutes`` has ``route, us, bars``; ``requests`` has ``route, us`` and a ``request`` struct, which
    is null in the rows of minutes. Counts run within an hour, then over the hours of a route.
    """
    marks = minutes.unionByName(requests.withColumn("bars", F.lit(0)), allowMissingColumns=True).withColumn(
        "hour", F.floor(F.col("us") / F.lit(MICROS_PER_HOUR))
    )
    before = (Window.unboundedPreceding, -1)
    later_hours = Window.partitionBy("route").orderBy(F.col("hour").desc()).rowsBetween(*before)
    hours = marks.groupBy("route", "hour").agg(F.sum("bars").alias("bars")).select(
        "route", "hour", F.coalesce(F.sum("bars").over(later_hours), F.lit(0)).alias("in_later_hours")
    )
    # A minute at the upper bound itself is in range: the request comes before it.
    newest_first = F.col("us").desc(), F.col("request").isNull()
    same_hour = Window.partitionBy("route", "hour").orderBy(*newest_first).rowsBetween(*before)
    in_hour = F.coalesce(F.sum("bars").over(same_hour), F.lit(0))
    return (
        marks.withColumn("in_hour", in_hour)
        .join(hours, ["route", "hour"])
        .select("route", "us", "request", (F.col("in_later_hours") + F.col("in_hour")).alias("newer"))
    )


def _block(number: Column) -> Column:
    return F.floor(number / F.lit(MAX_LIMIT))


def top_rows_in_ranges(
    requests: DataFrame,
    rows: DataFrame,
    order: Sequence[Column],
    route: Column,
) -> DataFrame:
    """The first ``n`` rows by ``order`` among rows of the request's route inside ``[lo, hi]``.

    ``requests`` has ``request_id, route, lo, hi, n``, with ``n`` at most ``MAX_LIMIT``; ``rows`` has
    ``timestamp`` and whatever ``order`` names. ``route`` computes each row's route (a venue, or one
    constant for all). ``order`` must start with ``timestamp`` descending.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    in_minute = Window.partitionBy("route", "timestamp").orderBy(*order)
    front = (
        rows.withColumn("route", route)
        .withColumn("place", F.row_number().over(in_minute))
        .where(F.col("place") <= MAX_LIMIT)
        .withColumn("us", ntz_micros(F.col("timestamp")))
    )
    # The counts are small and read several times: write them once to the shared checkpoint folder.
    minutes = front.groupBy("route", "us").agg(F.count(F.lit(1)).alias("bars")).checkpoint()
    asked = requests.where(F.col("lo") <= F.col("hi")).select(
        "route",
        ntz_micros(F.col("hi")).alias("us"),
        F.struct("request_id", "n", ntz_micros(F.col("lo")).alias("lo_us")).alias("request"),
    )
    numbers = _numbers(minutes, asked)
    numbered = (
        front.join(numbers.where("request is null").select("route", "us", "newer"), ["route", "us"])
        .withColumn("number", F.col("newer") + F.col("place") - 1)
        .withColumn("block", _block(F.col("number")))
        .drop("newer", "place")
    )
    first, last = F.col("newer"), F.col("newer") + F.col("request.n") - 1
    wanted = numbers.where("request is not null").select(
        "route", "request.*", first.alias("first"), F.explode(F.sequence(_block(first), _block(last))).alias("block")
    )
    return (
        wanted.join(numbered, ["route", "block"])
        .withColumn("rank", F.col("number") - F.col("first") + 1)
        .where(F.col("rank").between(1, F.col("n")) & (F.col("us") >= F.col("lo_us")))
    )


def _requests_for(bounds: DataFrame, exchanges: Sequence[str]) -> DataFrame:
    return bounds.where(F.col("valid") & F.col("exchange").isin(*exchanges)).select(
        "request_id",
        F.col("exchange").alias("route"),
        F.col("lo_kst").alias("lo"),
        F.col("hi_kst").alias("hi"),
        F.col("effective_limit").alias("n"),
    )


def _answers(ranked: DataFrame) -> DataFrame:
    return ranked.select("request_id", F.col("rank").cast("int").alias("rank"), *STORED_BAR_COLUMNS)


def latest_bars_one_exchange(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Newest stored rows in range for single-venue requests, repeats and old versions included."""
    bounds = request_bounds(requests)
    reqs = _requests_for(bounds, VENUES)
    rows = prune_to_bounds(stored, bounds.where(F.col("valid")))
    ranked = top_rows_in_ranges(reqs, rows, one_exchange_order(), F.col("exchange_name"))
    return _answers(ranked)


def latest_bars_all_exchanges(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Newest distinct stored rows in range across every venue, for ``all_exchange`` requests."""
    bounds = request_bounds(requests)
    reqs = _requests_for(bounds, (ALL_EXCHANGES,))
    rows = prune_to_bounds(stored, bounds.where(F.col("valid"))).select(*STORED_BAR_COLUMNS).distinct()
    ranked = top_rows_in_ranges(reqs, rows, all_exchange_order(), F.lit(ALL_EXCHANGES))
    return _answers(ranked)


def latest_bars_all_exchanges_as_coded(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """The original all-venue answer, where only Bybit rows are held to the range.

    Binance and BitMEX rows of any time compete with in-range Bybit rows. Those unbounded rows
    are the same for every request, so only their global newest ``MAX_LIMIT`` distinct rows can
    ever reach an answer; that bounded set is broadcast to the requests.
    """
    bounds = request_bounds(requests)
    reqs = bounds.where(F.col("valid") & (F.col("exchange") == ALL_EXCHANGES))
    distinct_rows = stored.select(*STORED_BAR_COLUMNS).distinct()
    bybit = top_rows_in_ranges(
        _requests_for(bounds, (ALL_EXCHANGES,)),
        distinct_rows.where(F.col("exchange_name") == "bybit"),
        all_exchange_order(),
        F.lit(ALL_EXCHANGES),
    ).select("request_id", "n", *STORED_BAR_COLUMNS)
    unbounded = (
        distinct_rows.where(F.col("exchange_name").isin("binance", "bitmex"))
        .orderBy(*all_exchange_order())
        .limit(MAX_LIMIT)
    )
    others = reqs.select("request_id", F.col("effective_limit").alias("n")).crossJoin(
        F.broadcast(unbounded)
    )
    merged = bybit.unionByName(others)
    ranked = merged.withColumn(
        "rank", F.row_number().over(Window.partitionBy("request_id").orderBy(*all_exchange_order()))
    ).where(F.col("rank") <= F.col("n"))
    return _answers(ranked)


def latest_version_bars_in_range(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Every valid request answered from the latest-wins view, one row per minute and symbol."""
    bounds = request_bounds(requests)
    rows = prune_to_bounds(latest, bounds.where(F.col("valid")))
    order = [F.col("timestamp").desc(), F.col("exchange_name").asc(), F.col("symbol").asc()]
    single = top_rows_in_ranges(_requests_for(bounds, VENUES), rows, order, F.col("exchange_name"))
    every = top_rows_in_ranges(
        _requests_for(bounds, (ALL_EXCHANGES,)), rows, order, F.lit(ALL_EXCHANGES)
    )
    return _answers(single).unionByName(_answers(every))


def serve_bar_requests(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """The query endpoint over a batch of requests: route, bound, rank and limit."""
    return latest_bars_one_exchange(requests, stored).unionByName(
        latest_bars_all_exchanges(requests, stored)
    )


def _ts_text(ntz: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS``, whatever the session's time zone."""
    micros = F.pmod(ntz_micros(ntz), F.lit(1_000_000)).cast("string")
    return F.concat(F.substring(ntz.cast("string"), 1, 19), F.lit("."), F.lpad(micros, 6, "0"))


def export_bar_requests_json(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Each valid request's answer as one JSON array of positional row arrays, encoded once.

    A request's answer is at most ``MAX_LIMIT`` rows, so gathering it into one value is bounded.
    """
    answers = serve_bar_requests(requests, stored)
    per_request = answers.groupBy("request_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "rank",
                    "exchange_name",
                    "symbol",
                    _ts_text(F.col("timestamp")).alias("ts"),
                    "taker_buy_volume",
                    "taker_sell_volume",
                    _ts_text(kst_wall_clock(F.col("created_at"))).alias("created"),
                )
            )
        ).alias("rows")
    )

    def row_array(r: Column) -> Column:
        fields = ("exchange_name", "symbol", "ts", "taker_buy_volume", "taker_sell_volume", "created")
        return F.array(*[r[f].cast("variant") for f in fields])

    valid = request_bounds(requests).where(F.col("valid")).select("request_id")
    joined = valid.join(per_request, "request_id", "left")
    payload = F.when(
        F.col("rows").isNull(), F.lit("[]")
    ).otherwise(F.to_json(F.transform(F.col("rows"), row_array)))
    return joined.select("request_id", payload.alias("payload"))


def request_outcomes(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Every request with what the endpoint did with it and how many rows it answered.

    ``outcome`` is ``unknown_exchange`` for a name outside the venues and ``all_exchange``,
    ``reversed_bounds`` when the range is empty, ``no_bars`` when nothing lies in it, else
    ``answered``.
    """
    bounds = request_bounds(requests)
    answered = serve_bar_requests(requests, stored).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    joined = bounds.join(answered, "request_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    outcome = (
        F.when(~F.col("valid"), F.lit("unknown_exchange"))
        .when(F.col("empty_range"), F.lit("reversed_bounds"))
        .when(rows == 0, F.lit("no_bars"))
        .otherwise(F.lit("answered"))
    )
    return joined.select(
        "request_id", "exchange", "lo_kst", "hi_kst", "effective_limit", rows.alias("rows"), outcome.alias("outcome")
    )

"""Trades gathered by repeated REST polls: validation, cross-poll dedup and polling progress.

Consecutive polls return overlapping windows of recent trades, so one trade appears in many
polls. Dedup merges those copies with the same trade key as the trade stream and remembers the
poll that first delivered each trade; progress reports are running sums over that first poll.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takerflow.functions.keys import trade_key_text
from takerflow.functions.sides import BUY, SELL
from takerflow.functions.times import MICROS_PER_DAY
from takerflow.operators.feed import dedup_trades
from takerflow.sources.polls import (
    POLL_COLUMNS,
    classify_poll_payloads,
    element_text,
    union_poll_trades,
)

NORMALIZED_COLUMNS = (
    "poll_id",
    "position",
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
DEDUP_COLUMNS = (
    "first_poll_id",
    "position",
    "exchange_name",
    "symbol",
    "trade_id",
    "event_time",
    "time_kst",
    "side",
    "qty",
    "price",
    "quote_qty",
    "polls",
)
RUN_KEY = ("exchange_name", "symbol")


def element_side(exchange_name: Column, side: Column, is_buyer_maker: Column) -> Column:
    binance = F.when(is_buyer_maker == F.lit(False), F.lit(BUY)).when(
        is_buyer_maker == F.lit(True), F.lit(SELL)
    )
    return F.when(exchange_name == "binance", binance).otherwise(F.when(side.isin(BUY, SELL), side))


def _checked(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Union rows with their taker side and first failing check (null when valid)."""
    rows = union_poll_trades(classified, keep)
    side = element_side(F.col("exchange_name"), F.col("side"), F.col("is_buyer_maker"))
    reason = (
        F.when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(side.isNull(), F.lit("bad_side"))
        .when(F.col("qty").isNull(), F.lit("bad_qty"))
    )
    return rows.withColumn("taker_side", side).withColumn("reason", reason)


def normalize_poll_trades(polls: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One canonical trade row per valid element of a usable poll (repeats across polls stay)."""
    checked = _checked(classify_poll_payloads(polls), keep)
    return checked.where(F.col("reason").isNull()).select(
        "poll_id",
        "position",
        "exchange_name",
        "symbol",
        "trade_id",
        "event_time",
        "time_kst",
        F.col("taker_side").alias("side"),
        "qty",
        "price",
        "quote_qty",
        *keep,
    )


def rejected_poll_records(polls: DataFrame) -> DataFrame:
    """Unusable payloads (one row per poll) and invalid elements (one row each), with a reason."""
    classified = classify_poll_payloads(polls)
    bad_polls = classified.where(F.col("payload_class").isin("error", "malformed", "missing")).select(
        "poll_id",
        F.lit(None).cast("int").alias("position"),
        "exchange_name",
        "symbol",
        F.col("payload_class").alias("reason"),
        F.col("body").alias("raw"),
    )
    # Invalid elements are found column-wise; only they go back to their body for the raw text
    # (a join on poll_id whose small side, the rejects, the planner can broadcast).
    bad_keys = (
        _checked(classified)
        .where(F.col("reason").isNotNull())
        .select("poll_id", "position", "exchange_name", "symbol", "reason")
    )
    bodies = classified.select("poll_id", F.col("text"))
    bad_elements = bad_keys.join(bodies, "poll_id").select(
        "poll_id",
        "position",
        "exchange_name",
        "symbol",
        "reason",
        element_text(F.col("exchange_name"), F.col("text"), F.col("position")).alias("raw"),
    )
    return bad_polls.unionByName(bad_elements)


def dedup_poll_trades(polls: DataFrame) -> DataFrame:
    """One row per distinct trade across polls, from its earliest poll, with the polls holding it."""
    trades = normalize_poll_trades(polls, ("polled_at",))
    order = ("polled_at", "poll_id", "position")
    payload = tuple(c for c in NORMALIZED_COLUMNS if c not in order)
    merged = dedup_trades(trades, order, payload, "poll_id")
    return merged.select(
        F.col("first.poll_id").alias("first_poll_id"),
        *[F.col(f"first.{c}").alias(c) for c in NORMALIZED_COLUMNS if c != "poll_id"],
        F.col("copies").cast("int").alias("polls"),
    ).select(*DEDUP_COLUMNS)


def distinct_poll_trades(polls: DataFrame) -> DataFrame:
    """Distinct poll trades in the canonical trade shape (for bars and streams)."""
    return dedup_poll_trades(polls).drop("polls")


def dedup_poll_trades_projected(polls: DataFrame) -> DataFrame:
    """Distinct trades under the original projected key: second, side and size (plus id on Bybit).

    Different trades sharing the second, side and size merge on Binance and BitMEX; that
    undercount is what the original pipeline computed.
    """
    trades = normalize_poll_trades(polls, ("polled_at",))
    key = (
        F.col("exchange_name"),
        F.col("symbol"),
        F.when(F.col("exchange_name") == "bybit", F.col("trade_id")).alias("trade_id"),
        F.col("time_kst"),
        F.col("side"),
        F.col("qty"),
    )
    return (
        trades.groupBy(*key)
        .agg(F.min(F.struct("polled_at", "poll_id")).alias("first"))
        .select(
            "exchange_name",
            "symbol",
            "trade_id",
            "time_kst",
            "side",
            "qty",
            F.col("first.poll_id").alias("first_poll_id"),
        )
    )


def _progress(polls: DataFrame, firsts: DataFrame) -> DataFrame:
    """Every poll with the trades it delivered first and the running total of its run."""
    new = firsts.groupBy("first_poll_id").agg(F.count(F.lit(1)).alias("new_trades"))
    run = (
        Window.partitionBy(*RUN_KEY)
        .orderBy("polled_at", "poll_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    every = polls.select(*POLL_COLUMNS).join(
        new.withColumnRenamed("first_poll_id", "poll_id"), "poll_id", "left"
    )
    counted = every.withColumn("new_trades", F.coalesce(F.col("new_trades"), F.lit(0)).cast("bigint"))
    return counted.select(
        "poll_id",
        "exchange_name",
        "symbol",
        "polled_at",
        "new_trades",
        F.sum("new_trades").over(run).cast("bigint").alias("distinct_trades"),
    )


def poll_progress(polls: DataFrame) -> DataFrame:
    return _progress(polls, dedup_poll_trades(polls))


def poll_progress_projected(polls: DataFrame) -> DataFrame:
    return _progress(polls, dedup_poll_trades_projected(polls))


# Sketch precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def approx_poll_progress(polls: DataFrame) -> DataFrame:
    """Approximate running distinct-trade count per poll from mergeable HLL sketches.

    Each poll is summarised by one sketch (partial aggregation, no shuffle of trades); a running
    union of sketches over a run's polls gives the estimate, clamped to never decrease.
    """
    trades = normalize_poll_trades(polls)
    sketches = trades.groupBy("poll_id").agg(
        F.hll_sketch_agg(trade_key_text(), HLL_LG_K).alias("sketch")
    )
    run = (
        Window.partitionBy(*RUN_KEY)
        .orderBy("polled_at", "poll_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    every = polls.select(*POLL_COLUMNS).join(sketches, "poll_id", "left")
    running = every.withColumn("merged", F.hll_union_agg("sketch", True).over(run))
    estimate = F.coalesce(F.hll_sketch_estimate("merged"), F.lit(0)).cast("bigint")
    return running.withColumn("estimate", estimate).select(
        "poll_id",
        "exchange_name",
        "symbol",
        "polled_at",
        F.max("estimate").over(run).alias("approx_distinct_trades"),
    )


def poll_id_gaps(polls: DataFrame) -> DataFrame:
    """Binance polls whose smallest trade id skips past every id seen in earlier polls."""
    trades = normalize_poll_trades(polls.where(F.col("exchange_name") == "binance"), ("polled_at",))
    per_poll = trades.groupBy("poll_id", "symbol", "polled_at").agg(
        F.min(F.col("trade_id").try_cast("bigint")).alias("min_id"),
        F.max(F.col("trade_id").try_cast("bigint")).alias("max_id"),
    )
    earlier = (
        Window.partitionBy("symbol")
        .orderBy("polled_at", "poll_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prev = per_poll.withColumn("prev_max_id", F.max("max_id").over(earlier))
    return with_prev.where(F.col("min_id") > F.col("prev_max_id") + 1).select(
        "poll_id",
        "symbol",
        "polled_at",
        "prev_max_id",
        "min_id",
        (F.col("min_id") - F.col("prev_max_id") - 1).alias("missed_ids"),
    )


# Polls of one pair at most this far apart belong to the same polling run (bursts are ~2 s apart).
RUN_GAP_SECONDS = 60


def poll_runs(polls: DataFrame, gap_seconds: int = RUN_GAP_SECONDS) -> DataFrame:
    """Each poll with its run: the first poll of the burst of its pair's polls it belongs to.

    Sessionization over the polls table (one row per response, far smaller than the trades): a
    poll opens a new run when it follows the previous poll of its pair by more than the gap.
    """
    order = Window.partitionBy(*RUN_KEY).orderBy("polled_at", "poll_id")
    gap = F.unix_micros(F.col("polled_at")) - F.unix_micros(F.lag("polled_at").over(order))
    opens = F.col("_gap").isNull() | (F.col("_gap") > F.lit(gap_seconds * 1_000_000))
    marked = polls.select(*POLL_COLUMNS).withColumn("_gap", gap).withColumn(
        "_opens", F.when(opens, F.col("poll_id"))
    )
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.select(
        "poll_id", F.last("_opens", ignorenulls=True).over(running).alias("run_id")
    )


#: What the bars of polling runs need of each trade.
RUN_BAR_COLUMNS = ("exchange_name", "symbol", "run_id", "time_kst", "side", "qty")


def distinct_poll_trades_per_run(
    polls: DataFrame,
    gap_seconds: int = RUN_GAP_SECONDS,
    columns: Sequence[str] = (*NORMALIZED_COLUMNS, "run_id"),
) -> DataFrame:
    """Distinct trades of each polling run: a trade repeated inside a run counts once per run.

    ``columns`` narrows what each trade carries through the shuffle, not which copy is kept.
    """
    trades = normalize_poll_trades(polls, ("polled_at",)).join(
        poll_runs(polls, gap_seconds), "poll_id"
    )
    order = ("polled_at", "poll_id", "position")
    payload = tuple(c for c in columns if c not in order)
    merged = dedup_trades(
        trades.withColumn("k_run", F.col("run_id")), order, payload, "poll_id"
    )
    return merged.select(*[F.col(f"first.{c}").alias(c) for c in columns])


def numbered_runs(polls: DataFrame, after: Sequence[int] = ()) -> DataFrame:
    """Polling runs numbered from 0 by their last poll: run_id, last_us, last_poll and order.

    ``after`` leaves out runs whose last poll (time in microseconds, poll_id) is not beyond it. Runs
    are numbered per day, and the days' totals are added up, so that no task orders all runs.
    """
    last = F.max(F.struct(F.unix_micros("polled_at").alias("us"), "poll_id")).alias("last")
    runs = poll_runs(polls).join(polls.select("poll_id", "polled_at"), "poll_id").groupBy("run_id").agg(last)
    runs = runs.select("run_id", F.col("last.us").alias("last_us"), F.col("last.poll_id").alias("last_poll"))
    if after:
        us, poll = map(F.lit, after)
        runs = runs.where((F.col("last_us") > us) | ((F.col("last_us") == us) & (F.col("last_poll") > poll)))
    runs = runs.withColumn("day", F.floor(F.col("last_us") / F.lit(MICROS_PER_DAY)))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = runs.groupBy("day").agg(F.count("*").alias("n"))
    days = days.select("day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("day").orderBy("last_us", "last_poll")
    order = F.col("earlier") + F.row_number().over(within) - 1
    return runs.join(days, "day").select("run_id", "last_us", "last_poll", order.alias("order"))

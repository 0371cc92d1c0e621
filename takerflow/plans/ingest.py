"""Batch ingest jobs: landed trades to the bar store, backfills, reconciliation and SQL export.

Every job writes only under a folder it is given (or a fresh folder under the session's shared
``spark.checkpoint.dir``): the bar store and quarantine tables. Jobs given the same folder load into
the same lasting store, which begins with the landed ``bar_loads`` rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.functions.times import ntz_literal, minute_of
from takerflow.operators import bars, feed, polls, store
from takerflow.plans import feed as feed_plans
from takerflow.plans import polls as poll_plans
from takerflow.schemas import BAR_KEY
from takerflow.session import ensure_checkpoint_dir, new_work_dir
from takerflow.sources import tables
from takerflow.sources.bar_store import BarStore

# Load stamp used when a caller gives none: after every landed load, so this load wins.
DEFAULT_STAMP = dt.datetime(2026, 11, 5, 0, 0, 0, tzinfo=dt.timezone.utc)
# Backfill range used when a caller gives none: the first Korean day of the landed trades.
DEFAULT_BACKFILL_RANGE = ("2026-11-02 09:00:00", "2026-11-03 08:59:00")
# Relative tolerance below which computed and stored volumes count as equal.
DRIFT_TOLERANCE = 1e-9


def open_store(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> BarStore:
    """The bar store under ``work_dir``; a new one starts with the landed ``bar_loads`` rows.

    Jobs given the same folder load into the same store, run after run. Without a folder, the job
    gets a store of its own.
    """
    root = work_dir or new_work_dir(spark, "bar-store")
    return BarStore(spark, f"{root}/store").initialize(tables.bar_loads(spark, tables_dir))


def quarantine(rows: DataFrame, path: str) -> None:
    """Write rejected input aside, as a table that can be inspected and replayed."""
    rows.write.mode("append").parquet(path)


def load_and_compact(target: BarStore, new_bars: DataFrame, stamp, compact: bool) -> DataFrame:
    """Append one load, optionally compact the partitions it touched; return the load's rows."""
    ensure_checkpoint_dir(target.spark)
    appended = target.append(new_bars, stamp).checkpoint()
    if compact:
        target.compact(touched=appended)
    return appended


def append_bar_load(
    spark: SparkSession, tables_dir: str, stamp=DEFAULT_STAMP, work_dir: str | None = None
) -> DataFrame:
    """Append the trade stream's bars to the store as one load; return the whole store."""
    target = open_store(spark, tables_dir, work_dir)
    trades = feed.dedup_feed_trades(tables.trade_feed(spark, tables_dir)).drop("copies")
    target.append(bars.taker_volume_bars(trades), stamp)
    return target.read()


def compact_bar_store(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Compact the store so each minute keeps its latest row; return the store read back."""
    target = open_store(spark, tables_dir, work_dir)
    target.compact()
    return target.read()


def ingest_feed_to_bar_store(
    spark: SparkSession, tables_dir: str, stamp=DEFAULT_STAMP, work_dir: str | None = None
) -> DataFrame:
    """Validate, dedup, compute bars and load them; the latest load wins after compaction."""
    root = work_dir or new_work_dir(spark, "ingest-feed")
    landed = tables.trade_feed(spark, tables_dir)
    quarantine(feed.rejected_feed_trades(landed), f"{root}/quarantine/feed")
    trades = feed.dedup_feed_trades(landed).drop("copies")
    target = open_store(spark, tables_dir, root)
    return load_and_compact(target, bars.taker_volume_bars(trades), stamp, compact=True)


def ingest_polls_to_bar_store(
    spark: SparkSession, tables_dir: str, stamp=DEFAULT_STAMP, work_dir: str | None = None
) -> DataFrame:
    """Polls to bars: quarantine bad payloads and elements, dedup across polls, load, compact."""
    root = work_dir or new_work_dir(spark, "ingest-polls")
    landed = tables.trade_polls(spark, tables_dir)
    quarantine(polls.rejected_poll_records(landed), f"{root}/quarantine/polls")
    trades = polls.distinct_poll_trades(landed)
    target = open_store(spark, tables_dir, root)
    return load_and_compact(target, bars.taker_volume_bars(trades), stamp, compact=True)


def ingest_polls_as_coded(
    spark: SparkSession, tables_dir: str, stamp=DEFAULT_STAMP, work_dir: str | None = None
) -> DataFrame:
    """The original pipeline's numbers: projected dedup key, position-paired sides, no compaction."""
    root = work_dir or new_work_dir(spark, "ingest-polls-as-coded")
    landed = tables.trade_polls(spark, tables_dir)
    quarantine(polls.rejected_poll_records(landed), f"{root}/quarantine/polls")
    trades = polls.dedup_poll_trades_projected(landed)
    target = open_store(spark, tables_dir, root)
    positional = bars.taker_volume_bars_positional(trades)
    return load_and_compact(target, positional, stamp, compact=False)


#: Name under which the store remembers how far the polling runs are loaded.
POLL_RUNS = "poll-runs"


def load_poll_runs_into_bar_store(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Turn each new polling run into bars of its own and load them; return the current view.

    Runs (bursts of one pair's polls) are loaded in order of their last poll, each newer than all
    loads before it, so a minute shows its last run. All of them appear in one step, and the store
    remembers the last one: called again, the job loads only runs that have begun or grown since.
    """
    ensure_checkpoint_dir(spark)
    root = work_dir or new_work_dir(spark, "poll-runs")
    target = open_store(spark, tables_dir, root)
    landed = tables.trade_polls(spark, tables_dir)
    runs = polls.numbered_runs(landed, target.manifest()["progress"].get(POLL_RUNS, ())).checkpoint()
    end, last = runs.agg(F.max(F.struct("last_us", "last_poll")), F.max("order")).first()
    if end is None:
        return target.latest()
    new_polls = polls.poll_runs(landed).join(runs, "run_id", "left_semi").select("poll_id")
    landed = landed.join(new_polls, "poll_id", "left_semi")
    quarantine(polls.rejected_poll_records(landed), f"{root}/quarantine/polls")
    trades = polls.distinct_poll_trades_per_run(landed, columns=polls.RUN_BAR_COLUMNS)
    run_bars = bars.taker_volume_bars(trades, keys=("exchange_name", "symbol", "run_id"))
    numbered = run_bars.join(runs.select("run_id", "order"), "run_id")
    loaded = target.append_next(numbered, POLL_RUNS, list(end), F.col("order"), last)
    if loaded is not None:
        target.compact(touched=loaded)
    return target.latest()


def bar_store_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of minutes the store lacks, as ranges to backfill, and the trades in each."""
    trades = feed.dedup_feed_trades(tables.trade_feed(spark, tables_dir), GAP_COLUMNS)
    return store.store_gaps(tables.bar_loads(spark, tables_dir), trades)


#: What a trade must carry to be counted per minute.
GAP_COLUMNS = ("exchange_name", "symbol", "time_kst")


def repair_bar_store(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Recompute minutes that are missing or were loaded too early; return the current view.

    The repaired bars are one load, newer than every stored load and every trade's arrival.
    """
    ensure_checkpoint_dir(spark)
    target = open_store(spark, tables_dir, work_dir)
    columns = ("exchange_name", "symbol", "time_kst", "received_at", "side", "qty")
    trades = feed.dedup_feed_trades(tables.trade_feed(spark, tables_dir), columns).drop("copies").checkpoint()
    repaired = store.bars_to_repair(target.latest(), bars.taker_volume_bars(trades), trades).checkpoint()
    if not repaired.isEmpty():
        landed = trades.agg(F.unix_micros(F.max("received_at"))).first()[0]
        target.append_next(repaired, f"repair-{uuid.uuid4().hex}", [0], after=landed)
    return target.latest()


def compact_bar_store_after_backfill(
    spark: SparkSession, tables_dir: str, stamp=DEFAULT_STAMP, work_dir: str | None = None
) -> DataFrame:
    """Backfill a day of bars into the store, compact it and read it back."""
    root = work_dir or new_work_dir(spark, "backfill-and-compact")
    backfill_bars_from_feed(spark, tables_dir, stamp=stamp, work_dir=root)
    target = open_store(spark, tables_dir, root)
    target.compact()
    return target.read()


def backfill_bars(
    trades: DataFrame, lo, hi
) -> DataFrame:
    """Whole-minute bars recomputed from every distinct trade whose minute lies in ``[lo, hi]``."""
    minute = minute_of(F.col("time_kst"))
    in_range = trades.where(minute.between(ntz_literal(lo), ntz_literal(hi)))
    return bars.taker_volume_bars(in_range)


def backfill_bars_from_feed(
    spark: SparkSession,
    tables_dir: str,
    lo=DEFAULT_BACKFILL_RANGE[0],
    hi=DEFAULT_BACKFILL_RANGE[1],
    stamp=DEFAULT_STAMP,
    work_dir: str | None = None,
) -> DataFrame:
    """Recompute a Korean-time range from all landed trades (late ones included) as a new load."""
    trades = feed.dedup_feed_trades(tables.trade_feed(spark, tables_dir)).drop("copies")
    target = open_store(spark, tables_dir, work_dir)
    return load_and_compact(target, backfill_bars(trades, lo, hi), stamp, compact=False)


def bars_drift(computed: DataFrame, stored: DataFrame, tolerance: float = DRIFT_TOLERANCE) -> DataFrame:
    """Minutes present on one side only, or whose volumes differ beyond ``tolerance`` (relative)."""
    c = computed.select(
        *BAR_KEY,
        F.col("taker_buy_volume").alias("computed_buy"),
        F.col("taker_sell_volume").alias("computed_sell"),
        F.lit(True).alias("_in_computed"),
    )
    s = stored.select(
        *BAR_KEY,
        F.col("taker_buy_volume").alias("stored_buy"),
        F.col("taker_sell_volume").alias("stored_sell"),
        F.lit(True).alias("_in_stored"),
    )
    joined = c.join(s, list(BAR_KEY), "full_outer")

    def differs(a: str, b: str):
        x, y = F.col(a), F.col(b)
        one_null = x.isNull() != y.isNull()
        gap = F.abs(x - y) > F.lit(tolerance) * F.greatest(F.abs(x), F.abs(y))
        return one_null | (x.isNotNull() & y.isNotNull() & gap)

    status = (
        F.when(F.col("_in_stored").isNull(), F.lit("missing_in_store"))
        .when(F.col("_in_computed").isNull(), F.lit("missing_in_feed"))
        .when(differs("computed_buy", "stored_buy") | differs("computed_sell", "stored_sell"), F.lit("differs"))
    )
    return joined.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *BAR_KEY, "computed_buy", "computed_sell", "stored_buy", "stored_sell", "status"
    )


def bars_vs_store_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = feed.dedup_feed_trades(tables.trade_feed(spark, tables_dir)).drop("copies")
    latest = store.latest_bars(tables.bar_loads(spark, tables_dir))
    return bars_drift(bars.taker_volume_bars(trades), latest)


# Embedded database used when no URL is given: an in-memory Derby inside this process.
EMBEDDED_DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def bars_to_sql_table(
    spark: SparkSession,
    tables_dir: str,
    url: str | None = None,
    properties: dict | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Copy the latest-wins view into one SQL table per venue and read the tables back."""
    from takerflow.sources import jdbc

    if url is None:
        url = f"jdbc:derby:memory:bars_{uuid.uuid4().hex[:12]};create=true"
        properties = {**EMBEDDED_DERBY, **(properties or {})}
    props = properties or {}
    latest = store.latest_bars(tables.bar_loads(spark, tables_dir))
    others = jdbc.write_bars(spark, latest, url, props)
    root = work_dir or new_work_dir(spark, "sql-export")
    others.write.mode("overwrite").parquet(f"{root}/not_written")
    return jdbc.read_bars(spark, url, props)


_STAMP_SQL = "TIMESTAMPTZ '2026-11-05 00:00:00+00'"
_FEED_BARS_SQL = (
    "WITH "
    + feed_plans.DEDUP_FEED_SQL
    + ",\nmeasured AS (SELECT *, qty AS measure FROM trades)"
    + feed_plans.OVERLAP_BARS_SQL
)

APPEND_BAR_LOAD_SQL = (
    _FEED_BARS_SQL
    + f"\nSELECT * FROM bar_loads UNION ALL SELECT *, {_STAMP_SQL} AS created_at FROM bars"
)

INGEST_FEED_TO_BAR_STORE_SQL = _FEED_BARS_SQL + f"\nSELECT *, {_STAMP_SQL} AS created_at FROM bars"

BACKFILL_BARS_FROM_FEED_SQL = (
    "WITH "
    + feed_plans.DEDUP_FEED_SQL
    + f""",
measured AS (
  SELECT *, qty AS measure FROM trades
  WHERE date_trunc('minute', time_kst) BETWEEN TIMESTAMP '{DEFAULT_BACKFILL_RANGE[0]}'
    AND TIMESTAMP '{DEFAULT_BACKFILL_RANGE[1]}'
)"""
    + feed_plans.OVERLAP_BARS_SQL
    + f"\nSELECT *, {_STAMP_SQL} AS created_at FROM bars"
)

BARS_VS_STORE_DRIFT_SQL = (
    _FEED_BARS_SQL
    + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY exchange_name, symbol, timestamp
      ORDER BY created_at DESC, taker_buy_volume DESC NULLS LAST, taker_sell_volume DESC NULLS LAST
    ) AS rn FROM bar_loads
  ) WHERE rn = 1
),
j AS (
  SELECT coalesce(c.exchange_name, s.exchange_name) AS exchange_name,
    coalesce(c.symbol, s.symbol) AS symbol, coalesce(c.timestamp, s.timestamp) AS timestamp,
    c.taker_buy_volume AS computed_buy, c.taker_sell_volume AS computed_sell,
    s.taker_buy_volume AS stored_buy, s.taker_sell_volume AS stored_sell,
    c.exchange_name IS NOT NULL AS in_c, s.exchange_name IS NOT NULL AS in_s
  FROM bars c FULL OUTER JOIN latest s USING (exchange_name, symbol, timestamp)
)
SELECT exchange_name, symbol, timestamp, computed_buy, computed_sell, stored_buy, stored_sell,
  CASE WHEN NOT in_s THEN 'missing_in_store' WHEN NOT in_c THEN 'missing_in_feed' ELSE 'differs' END AS status
FROM j
WHERE NOT in_s OR NOT in_c
  OR (computed_buy IS NULL) <> (stored_buy IS NULL) OR (computed_sell IS NULL) <> (stored_sell IS NULL)
  OR abs(computed_buy - stored_buy) > 1e-9 * greatest(abs(computed_buy), abs(stored_buy))
  OR abs(computed_sell - stored_sell) > 1e-9 * greatest(abs(computed_sell), abs(stored_sell))"""
)

INGEST_POLLS_TO_BAR_STORE_SQL = (
    poll_plans.POLL_ELEMENTS_SQL
    + ",\nmeasured AS (SELECT *, qty AS measure FROM trades)"
    + feed_plans.OVERLAP_BARS_SQL
    + f"\nSELECT *, {_STAMP_SQL} AS created_at FROM bars"
)

INGEST_POLLS_AS_CODED_SQL = (
    poll_plans.PROJECTED_TRADES_SQL
    + feed_plans.positional_bars_sql("firsts")
    + f"\nSELECT *, {_STAMP_SQL} AS created_at FROM bars"
)

BAR_STORE_GAPS_SQL = (
    "WITH "
    + feed_plans.DEDUP_FEED_SQL
    + """,
stored AS (SELECT DISTINCT exchange_name, symbol, timestamp FROM bar_loads),
steps AS (
  SELECT exchange_name, symbol, lag(timestamp) OVER w + INTERVAL 1 MINUTE AS gap_start,
    timestamp - INTERVAL 1 MINUTE AS gap_end
  FROM stored WINDOW w AS (PARTITION BY exchange_name, symbol ORDER BY timestamp)
)
SELECT g.exchange_name, g.symbol, gap_start, gap_end,
  date_diff('minute', gap_start, gap_end) + 1 AS minutes, count(t.exchange_name) AS trades
FROM (SELECT * FROM steps WHERE gap_start <= gap_end) g
LEFT JOIN trades t ON t.exchange_name = g.exchange_name AND t.symbol = g.symbol
  AND date_trunc('minute', t.time_kst) BETWEEN gap_start AND gap_end
GROUP BY ALL"""
)

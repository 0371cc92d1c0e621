"""Jobs over the stored bars (``bar_loads``): versions, the latest-wins view and load reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from takerflow.operators import store
from takerflow.sources import tables

# The range used when a caller gives none: the first Korean day of the landed bars.
DEFAULT_RANGE = ("2026-11-02 09:00:00", "2026-11-03 08:59:00")


def latest_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current view: one row per exchange, symbol and minute, from the newest load."""
    return store.latest_bars(tables.bar_loads(spark, tables_dir))


def taker_volume_by_hour_and_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars added up to Korean hours and days, with the number of minutes each has."""
    return store.volume_by_period(latest_bars(spark, tables_dir))


def duplicated_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.duplicated_minutes(tables.bar_loads(spark, tables_dir))


def duplicated_minute_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.duplicated_minute_rows(tables.bar_loads(spark, tables_dir))


def newest_load_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.newest_load_per_minute(tables.bar_loads(spark, tables_dir))


def superseded_bar_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.superseded_bar_rows(tables.bar_loads(spark, tables_dir))


def distinct_bar_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.distinct_bar_union(tables.bar_loads(spark, tables_dir))


def bars_for_exchange(spark: SparkSession, tables_dir: str, name: str = "all_exchange") -> DataFrame:
    return store.bars_for_exchange(tables.bar_loads(spark, tables_dir), name)


def bars_with_exchange_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.bars_with_exchange_id(
        tables.bar_loads(spark, tables_dir), tables.exchanges(spark, tables_dir)
    )


def bar_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.bar_load_summary(tables.bar_loads(spark, tables_dir))


def bars_in_range(
    spark: SparkSession, tables_dir: str, lo: str = DEFAULT_RANGE[0], hi: str = DEFAULT_RANGE[1]
) -> DataFrame:
    return store.bars_in_range(tables.bar_loads(spark, tables_dir), lo, hi)


LATEST_BARS_SQL = """
SELECT exchange_name, symbol, timestamp, taker_buy_volume, taker_sell_volume, created_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY exchange_name, symbol, timestamp
    ORDER BY created_at DESC, taker_buy_volume DESC NULLS LAST, taker_sell_volume DESC NULLS LAST
  ) AS rn
  FROM bar_loads
) WHERE rn = 1"""

DUPLICATED_MINUTES_SQL = """
SELECT exchange_name, symbol, timestamp, count(*) AS versions
FROM bar_loads GROUP BY ALL HAVING count(*) > 1"""

DUPLICATED_MINUTE_ROWS_SQL = """
SELECT exchange_name, symbol, timestamp, taker_buy_volume, taker_sell_volume, created_at
FROM (SELECT *, count(*) OVER (PARTITION BY exchange_name, symbol, timestamp) AS n FROM bar_loads)
WHERE n > 1"""

NEWEST_LOAD_PER_MINUTE_SQL = """
SELECT exchange_name, symbol, timestamp, max(created_at) AS max_created_at
FROM bar_loads GROUP BY ALL HAVING count(*) > 1"""

SUPERSEDED_BAR_ROWS_SQL = """
SELECT DISTINCT exchange_name, symbol, timestamp, created_at
FROM (SELECT *, max(created_at) OVER (PARTITION BY exchange_name, symbol, timestamp) AS newest FROM bar_loads)
WHERE created_at < newest"""

DISTINCT_BAR_UNION_SQL = "SELECT DISTINCT * FROM bar_loads"

BARS_FOR_EXCHANGE_SQL = "SELECT * FROM bar_loads"

BARS_WITH_EXCHANGE_ID_SQL = """
SELECT e.exchange_id, b.exchange_name, b.symbol, b.timestamp, b.taker_buy_volume,
  b.taker_sell_volume, b.created_at
FROM bar_loads b LEFT JOIN exchanges e ON e.exchange_name = b.exchange_name"""

BAR_LOAD_SUMMARY_SQL = (
    "WITH latest AS ("
    + LATEST_BARS_SQL
    + """),
current AS (
  SELECT exchange_name, symbol, created_at, count(*) AS current_minutes FROM latest GROUP BY ALL
),
loads AS (
  SELECT exchange_name, symbol, created_at, count(*) AS rows, count(DISTINCT timestamp) AS minutes,
    min(timestamp) AS first_minute, max(timestamp) AS last_minute,
    CAST(sum(CASE WHEN taker_buy_volume IS NULL OR taker_sell_volume IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_rows
  FROM bar_loads GROUP BY ALL
)
SELECT l.*, coalesce(c.current_minutes, 0) AS current_minutes
FROM loads l LEFT JOIN current c USING (exchange_name, symbol, created_at)"""
)

BARS_IN_RANGE_SQL = f"""
SELECT * FROM bar_loads
WHERE timestamp BETWEEN TIMESTAMP '{DEFAULT_RANGE[0]}' AND TIMESTAMP '{DEFAULT_RANGE[1]}'"""

TAKER_VOLUME_BY_HOUR_AND_DAY_SQL = f"""
WITH latest AS ({LATEST_BARS_SQL}), both_units AS (
  SELECT 'hour' AS unit, date_trunc('hour', "timestamp") AS period_start, * FROM latest
  UNION ALL
  SELECT 'day', date_trunc('day', "timestamp"), * FROM latest)
SELECT exchange_name, symbol, unit, CAST(period_start AS TIMESTAMP) AS period_start,
  sum(taker_buy_volume) AS taker_buy_volume, sum(taker_sell_volume) AS taker_sell_volume,
  count(*) AS minutes
FROM both_units GROUP BY ALL"""

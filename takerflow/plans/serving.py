"""Jobs answering the batch of landed range requests (``bar_requests``) from the stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.operators import serving, store
from takerflow.plans import ingest
from takerflow.session import new_work_dir
from takerflow.sources import tables


def request_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.request_bounds(tables.bar_requests(spark, tables_dir))


def latest_bars_one_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.latest_bars_one_exchange(
        tables.bar_requests(spark, tables_dir), tables.bar_loads(spark, tables_dir)
    )


def latest_bars_all_exchanges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.latest_bars_all_exchanges(
        tables.bar_requests(spark, tables_dir), tables.bar_loads(spark, tables_dir)
    )


def latest_bars_all_exchanges_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.latest_bars_all_exchanges_as_coded(
        tables.bar_requests(spark, tables_dir), tables.bar_loads(spark, tables_dir)
    )


def latest_version_bars_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = store.latest_bars(tables.bar_loads(spark, tables_dir))
    return serving.latest_version_bars_in_range(tables.bar_requests(spark, tables_dir), latest)


def serve_bar_requests(
    spark: SparkSession, tables_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Answer every request; invalid ones are reported in a table under ``report_dir``."""
    requests = tables.bar_requests(spark, tables_dir)
    tables.set_aside(serving.invalid_requests(requests), "invalid-requests", report_dir)
    return serving.serve_bar_requests(requests, tables.bar_loads(spark, tables_dir))


def export_bar_requests_json(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One JSON payload per valid request, written as text lines to ``out_dir`` as well.

    The payloads are stored first, so that the requests are answered once for both.
    """
    payloads = serving.export_bar_requests_json(
        tables.bar_requests(spark, tables_dir), tables.bar_loads(spark, tables_dir)
    )
    path = new_work_dir(spark, "bar-request-payloads")
    payloads.write.parquet(path)
    payloads = spark.read.schema(payloads.schema).parquet(path)
    line = F.concat(
        F.lit('{"request_id":'), F.col("request_id").cast("string"),
        F.lit(',"payload":'), F.col("payload"), F.lit("}"),
    )
    folder = out_dir or new_work_dir(spark, "bar-request-answers")
    payloads.select(line.alias("value")).write.text(folder)
    return payloads


def answer_requests_after_ingest(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the trade stream's bars into the store, then answer every request from that store."""
    root = work_dir or new_work_dir(spark, "ingest-and-answer")
    ingest.ingest_feed_to_bar_store(spark, tables_dir, work_dir=root)
    requests = tables.bar_requests(spark, tables_dir)
    tables.set_aside(serving.invalid_requests(requests), "invalid-requests")
    current = ingest.open_store(spark, tables_dir, root).latest()
    return serving.serve_bar_requests(requests, current)


REQUEST_BOUNDS_SQL = """
SELECT request_id, exchange,
  exchange IN ('binance', 'bitmex', 'bybit', 'all_exchange') AS valid,
  timezone('UTC', to_timestamp(from_ts)) + INTERVAL 9 HOUR AS lo_kst,
  timezone('UTC', to_timestamp(to_ts)) + INTERVAL 9 HOUR AS hi_kst,
  CAST(CASE WHEN row_limit BETWEEN 10 AND 100 THEN row_limit ELSE 10 END AS INTEGER) AS effective_limit,
  to_timestamp(from_ts) > to_timestamp(to_ts) AS empty_range
FROM bar_requests"""

_RANKED_SQL = """
WITH b AS ({bounds}),
cand AS (
  SELECT r.request_id, r.effective_limit, x.*,
    row_number() OVER (PARTITION BY r.request_id ORDER BY {order}) AS rank
  FROM b r JOIN ({rows}) x ON {match}
  WHERE r.valid AND {requests}
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, exchange_name, symbol, timestamp,
  taker_buy_volume, taker_sell_volume, created_at
FROM cand WHERE rank <= effective_limit"""

_ONE_ORDER = (
    "x.timestamp DESC, x.symbol, x.created_at DESC, "
    "x.taker_buy_volume ASC NULLS FIRST, x.taker_sell_volume ASC NULLS FIRST"
)
_ALL_ORDER = (
    "x.timestamp DESC, x.exchange_name, x.symbol, x.created_at DESC, "
    "x.taker_buy_volume ASC NULLS FIRST, x.taker_sell_volume ASC NULLS FIRST"
)
_IN_RANGE = "x.timestamp BETWEEN r.lo_kst AND r.hi_kst"

LATEST_BARS_ONE_EXCHANGE_SQL = _RANKED_SQL.format(
    bounds=REQUEST_BOUNDS_SQL,
    order=_ONE_ORDER,
    rows="SELECT * FROM bar_loads",
    match=f"x.exchange_name = r.exchange AND {_IN_RANGE}",
    requests="r.exchange IN ('binance', 'bitmex', 'bybit')",
)

LATEST_BARS_ALL_EXCHANGES_SQL = _RANKED_SQL.format(
    bounds=REQUEST_BOUNDS_SQL,
    order=_ALL_ORDER,
    rows="SELECT DISTINCT * FROM bar_loads",
    match=_IN_RANGE,
    requests="r.exchange = 'all_exchange'",
)

LATEST_BARS_ALL_EXCHANGES_AS_CODED_SQL = _RANKED_SQL.format(
    bounds=REQUEST_BOUNDS_SQL,
    order=_ALL_ORDER,
    rows="SELECT DISTINCT * FROM bar_loads",
    match=f"(x.exchange_name IN ('binance', 'bitmex') OR (x.exchange_name = 'bybit' AND {_IN_RANGE}))",
    requests="r.exchange = 'all_exchange'",
)

_LATEST_ROWS = """
SELECT exchange_name, symbol, timestamp, taker_buy_volume, taker_sell_volume, created_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY exchange_name, symbol, timestamp
    ORDER BY created_at DESC, taker_buy_volume DESC NULLS LAST, taker_sell_volume DESC NULLS LAST
  ) AS rn FROM bar_loads
) WHERE rn = 1"""

LATEST_VERSION_BARS_IN_RANGE_SQL = _RANKED_SQL.format(
    bounds=REQUEST_BOUNDS_SQL,
    order="x.timestamp DESC, x.exchange_name, x.symbol",
    rows=_LATEST_ROWS,
    match=f"(r.exchange = 'all_exchange' OR x.exchange_name = r.exchange) AND {_IN_RANGE}",
    requests="TRUE",
)

SERVE_BAR_REQUESTS_SQL = (
    "SELECT * FROM ("
    + LATEST_BARS_ONE_EXCHANGE_SQL
    + ") UNION ALL SELECT * FROM ("
    + LATEST_BARS_ALL_EXCHANGES_SQL
    + ")"
)


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The endpoint's log: each request's outcome and answered row count."""
    return serving.request_outcomes(
        tables.bar_requests(spark, tables_dir), tables.bar_loads(spark, tables_dir)
    )


REQUEST_OUTCOMES_SQL = f"""
WITH b AS ({REQUEST_BOUNDS_SQL}),
answers AS (SELECT request_id, count(*) AS rows FROM ({SERVE_BAR_REQUESTS_SQL}) GROUP BY ALL)
SELECT b.request_id, b.exchange, b.lo_kst, b.hi_kst, b.effective_limit,
  coalesce(a.rows, 0) AS rows,
  CASE WHEN NOT b.valid THEN 'unknown_exchange' WHEN b.empty_range THEN 'reversed_bounds'
       WHEN coalesce(a.rows, 0) = 0 THEN 'no_bars' ELSE 'answered' END AS outcome
FROM b LEFT JOIN answers a USING (request_id)"""

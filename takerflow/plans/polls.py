"""Jobs over the landed REST poll responses (``trade_polls``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from takerflow.operators import bars, polls
from takerflow.plans import feed as feed_plans
from takerflow.sources import polls as poll_source
from takerflow.sources import tables


def classify_poll_payloads(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """The class of each response; responses without trades are also set aside with their bodies."""
    landed = tables.trade_polls(spark, tables_dir)
    classified = poll_source.classify_poll_payloads(landed).drop("text")
    tables.set_aside(classified.where("payload_class <> 'trades'"), "unusable-payloads", quarantine_dir)
    return poll_source.payload_classes(landed)


def parse_binance_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = poll_source.classify_poll_payloads(tables.trade_polls(spark, tables_dir))
    return poll_source.parse_binance(classified)


def parse_bitmex_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = poll_source.classify_poll_payloads(tables.trade_polls(spark, tables_dir))
    return poll_source.parse_bitmex(classified)


def parse_bybit_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = poll_source.classify_poll_payloads(tables.trade_polls(spark, tables_dir))
    return poll_source.parse_bybit(classified)


def union_poll_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = poll_source.classify_poll_payloads(tables.trade_polls(spark, tables_dir))
    return poll_source.union_poll_trades(classified)


def normalize_poll_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return polls.normalize_poll_trades(tables.trade_polls(spark, tables_dir))


def rejected_poll_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable payloads and invalid trade elements, set aside in a table."""
    rejected = polls.rejected_poll_records(tables.trade_polls(spark, tables_dir))
    return tables.set_aside(rejected, "rejected-poll-records")


def dedup_poll_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return polls.dedup_poll_trades(tables.trade_polls(spark, tables_dir))


def dedup_poll_trades_projected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return polls.dedup_poll_trades_projected(tables.trade_polls(spark, tables_dir))


def poll_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return polls.poll_progress(tables.trade_polls(spark, tables_dir))


def poll_progress_projected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return polls.poll_progress_projected(tables.trade_polls(spark, tables_dir))


def approx_poll_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return polls.approx_poll_progress(tables.trade_polls(spark, tables_dir))


def poll_id_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return polls.poll_id_gaps(tables.trade_polls(spark, tables_dir))


def taker_volume_bars_from_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free taker volume bars over distinct poll trades, spans taken over all polls."""
    trades = polls.distinct_poll_trades(tables.trade_polls(spark, tables_dir))
    return bars.taker_volume_bars(trades)


def taker_volume_bars_per_poll_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars as the original loader scoped them: per polling run, each filled and trimmed alone.

    A run is a burst of one pair's polls; trades are deduplicated within the run, and each run's
    bars span the overlap of its own buy and sell activity. ``run_id`` is the run's first poll.
    """
    trades = polls.distinct_poll_trades_per_run(
        tables.trade_polls(spark, tables_dir), columns=polls.RUN_BAR_COLUMNS
    )
    out = bars.taker_volume_bars(trades, keys=("exchange_name", "symbol", "run_id"))
    return out.select(
        "exchange_name", "symbol", "run_id", "timestamp", "taker_buy_volume", "taker_sell_volume"
    )


# Payload classes in SQL: DuckDB's JSON validation is strict (one complete value, white space allowed).
CLASSIFY_POLL_PAYLOADS_SQL = """
WITH typed AS (
  SELECT poll_id, exchange_name, symbol, polled_at, body,
    body IS NOT NULL AND json_valid(body) AS well_formed
  FROM trade_polls
),
counted AS (
  SELECT *,
    CASE
      WHEN NOT well_formed THEN NULL
      WHEN exchange_name = 'bybit' THEN
        CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'ARRAY'
          THEN json_array_length(body, '$.result') END
      ELSE CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) END
    END AS n
  FROM typed
)
SELECT poll_id, exchange_name, symbol, polled_at,
  CASE
    WHEN body IS NULL THEN 'missing'
    WHEN NOT well_formed THEN 'malformed'
    WHEN n IS NULL THEN 'error'
    WHEN n > 0 THEN 'trades'
    ELSE 'empty'
  END AS payload_class,
  CAST(CASE WHEN n > 0 THEN n ELSE 0 END AS INTEGER) AS n_elements
FROM counted"""


def _json_text(path: str) -> str:
    """SQL: a JSON field as text (strings as they are, other values as JSON text)."""
    return (
        f"CASE WHEN json_type(e, '{path}') = 'VARCHAR' THEN json_extract_string(e, '{path}') "
        f"WHEN json_type(e, '{path}') IN ('NULL') THEN NULL ELSE json_extract(e, '{path}')::VARCHAR END"
    )


def _json_amount(path: str) -> str:
    text = _json_text(path)
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST({text} AS DECIMAL(28,8)) END"
    )


def _json_iso(path: str) -> str:
    text = _json_text(path)
    return (
        f"CASE WHEN json_type(e, '{path}') = 'VARCHAR' AND regexp_full_match({text}, "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?Z') "
        f"THEN timezone('UTC', TRY_CAST(replace(replace({text}, 'T', ' '), 'Z', '') AS TIMESTAMP)) END"
    )


_EPOCH_MS = (
    "CASE WHEN json_type(e, '$.time') IN ('UBIGINT', 'BIGINT') "
    "AND abs(json_extract(e, '$.time')::HUGEINT) <= 999999999999999 "
    "THEN timezone('UTC', epoch_ms(json_extract(e, '$.time')::BIGINT)) "
    "WHEN json_type(e, '$.time') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.time'), '[0-9]{1,16}') "
    "THEN timezone('UTC', epoch_ms(json_extract_string(e, '$.time')::BIGINT)) END"
)

# Every element of every usable poll, typed by the venue's rules (the union of the venue readers).
POLL_ELEMENTS_SQL = (
    "WITH classified AS ("
    + CLASSIFY_POLL_PAYLOADS_SQL
    + """),
usable AS (
  SELECT c.poll_id, c.exchange_name, c.symbol AS poll_symbol, c.polled_at,
    CASE WHEN c.exchange_name = 'bybit' THEN json_extract(p.body, '$.result[*]')
         ELSE json_extract(p.body, '$[*]') END AS arr
  FROM classified c JOIN trade_polls p USING (poll_id)
  WHERE c.payload_class = 'trades' AND c.exchange_name IN ('binance', 'bitmex', 'bybit')
),
elements AS (
  SELECT poll_id, exchange_name, poll_symbol, polled_at,
    unnest(generate_series(0, len(arr) - 1)) AS position, unnest(arr) AS e
  FROM usable
),
typed AS (
  SELECT poll_id, CAST(position AS INTEGER) AS position, exchange_name, polled_at,
    CASE WHEN exchange_name = 'binance' THEN poll_symbol ELSE """
    + _json_text("$.symbol")
    + """ END AS symbol,
    CASE WHEN exchange_name = 'binance' AND regexp_full_match("""
    + _json_text("$.id")
    + """, '[0-9]+') THEN """
    + _json_text("$.id")
    + """ WHEN exchange_name = 'bybit' THEN """
    + _json_text("$.id")
    + """ END AS trade_id,
    CASE WHEN exchange_name <> 'binance' THEN """
    + _json_text("$.side")
    + """ END AS side,
    CASE WHEN exchange_name = 'binance' AND json_type(e, '$.isBuyerMaker') = 'BOOLEAN'
      THEN json_extract(e, '$.isBuyerMaker')::BOOLEAN END AS is_buyer_maker,
    CASE WHEN exchange_name = 'bitmex' THEN """
    + _json_amount("$.size")
    + " ELSE "
    + _json_amount("$.qty")
    + """ END AS qty,
    """
    + _json_amount("$.price")
    + """ AS price,
    CASE WHEN exchange_name = 'binance' THEN """
    + _json_amount("$.quoteQty")
    + """ END AS quote_qty,
    CASE WHEN exchange_name = 'bitmex' THEN """
    + _json_text("$.tickDirection")
    + """ END AS tick_direction,
    CASE WHEN exchange_name = 'binance' THEN """
    + _EPOCH_MS
    + " WHEN exchange_name = 'bitmex' THEN "
    + _json_iso("$.timestamp")
    + " ELSE "
    + _json_iso("$.time")
    + """ END AS event_time
  FROM elements
),
unioned AS (
  SELECT poll_id, position, exchange_name, symbol, trade_id, side, is_buyer_maker, qty, price,
    quote_qty, tick_direction, event_time,
    date_trunc('second', timezone('UTC', event_time)) AS time_utc,
    date_trunc('second', timezone('UTC', event_time)) + INTERVAL 9 HOUR AS time_kst,
    polled_at,
    CASE WHEN exchange_name = 'binance' THEN
      CASE WHEN is_buyer_maker = false THEN 'Buy' WHEN is_buyer_maker = true THEN 'Sell' END
      WHEN side IN ('Buy', 'Sell') THEN side END AS taker_side
  FROM typed
),
valid AS (
  SELECT * FROM unioned WHERE event_time IS NOT NULL AND taker_side IS NOT NULL AND qty IS NOT NULL
),
keyed AS (
  SELECT *,
    row_number() OVER (k ORDER BY polled_at, poll_id, position) AS rn,
    count(DISTINCT poll_id) OVER k AS polls
  FROM valid
  WINDOW k AS (
    PARTITION BY exchange_name, symbol, trade_id,
      CASE WHEN trade_id IS NULL THEN event_time END,
      CASE WHEN trade_id IS NULL THEN taker_side END,
      CASE WHEN trade_id IS NULL THEN qty END,
      CASE WHEN trade_id IS NULL THEN price END)
),
trades AS (
  SELECT poll_id AS first_poll_id, position, exchange_name, symbol, trade_id, event_time, time_kst,
    taker_side AS side, qty, price, quote_qty, CAST(polls AS INTEGER) AS polls
  FROM keyed WHERE rn = 1
)"""
)

UNION_POLL_TRADES_SQL = (
    POLL_ELEMENTS_SQL
    + """
SELECT poll_id, position, exchange_name, symbol, trade_id, side, is_buyer_maker, qty, price,
  quote_qty, tick_direction, event_time, time_utc, time_kst
FROM unioned"""
)

PARSE_BINANCE_POLLS_SQL = (
    POLL_ELEMENTS_SQL
    + """
SELECT poll_id, position, symbol, trade_id, price, qty, quote_qty, is_buyer_maker, event_time, time_utc, time_kst
FROM unioned WHERE exchange_name = 'binance'"""
)

PARSE_BITMEX_POLLS_SQL = (
    POLL_ELEMENTS_SQL
    + """
SELECT poll_id, position, symbol, side, qty AS size, price, tick_direction, event_time, time_utc, time_kst
FROM unioned WHERE exchange_name = 'bitmex'"""
)

PARSE_BYBIT_POLLS_SQL = (
    POLL_ELEMENTS_SQL
    + """
SELECT poll_id, position, symbol, trade_id, side, qty, price, event_time, time_utc, time_kst
FROM unioned WHERE exchange_name = 'bybit'"""
)

NORMALIZE_POLL_TRADES_SQL = (
    POLL_ELEMENTS_SQL
    + """
SELECT poll_id, position, exchange_name, symbol, trade_id, event_time, time_kst, taker_side AS side,
  qty, price, quote_qty
FROM valid"""
)

DEDUP_POLL_TRADES_SQL = POLL_ELEMENTS_SQL + "\nSELECT * FROM trades"

POLL_PROGRESS_SQL = (
    POLL_ELEMENTS_SQL
    + """,
new AS (SELECT first_poll_id AS poll_id, count(*) AS new_trades FROM trades GROUP BY ALL)
SELECT p.poll_id, p.exchange_name, p.symbol, p.polled_at,
  coalesce(n.new_trades, 0) AS new_trades,
  CAST(sum(coalesce(n.new_trades, 0)) OVER (
    PARTITION BY p.exchange_name, p.symbol ORDER BY p.polled_at, p.poll_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS distinct_trades
FROM trade_polls p LEFT JOIN new n USING (poll_id)"""
)

TAKER_VOLUME_BARS_FROM_POLLS_SQL = (
    POLL_ELEMENTS_SQL
    + ",\nmeasured AS (SELECT *, qty AS measure FROM trades)"
    + feed_plans.OVERLAP_BARS_SQL
    + "\nSELECT * FROM bars"
)

# Distinct trades under the older projected key: Korean second, side and size (plus id on Bybit).
PROJECTED_TRADES_SQL = (
    POLL_ELEMENTS_SQL
    + """,
projected AS (
  SELECT exchange_name, symbol, CASE WHEN exchange_name = 'bybit' THEN trade_id END AS trade_id,
    time_kst, taker_side AS side, qty, poll_id, polled_at,
    row_number() OVER (
      PARTITION BY exchange_name, symbol, CASE WHEN exchange_name = 'bybit' THEN trade_id END,
        time_kst, taker_side, qty
      ORDER BY polled_at, poll_id) AS rn
  FROM valid
),
firsts AS (
  SELECT exchange_name, symbol, trade_id, time_kst, side, qty, poll_id AS first_poll_id
  FROM projected WHERE rn = 1
)"""
)

DEDUP_POLL_TRADES_PROJECTED_SQL = PROJECTED_TRADES_SQL + "\nSELECT * FROM firsts"

POLL_PROGRESS_PROJECTED_SQL = (
    PROJECTED_TRADES_SQL
    + """,
new AS (SELECT first_poll_id AS poll_id, count(*) AS new_trades FROM firsts GROUP BY ALL)
SELECT p.poll_id, p.exchange_name, p.symbol, p.polled_at,
  coalesce(n.new_trades, 0) AS new_trades,
  CAST(sum(coalesce(n.new_trades, 0)) OVER (
    PARTITION BY p.exchange_name, p.symbol ORDER BY p.polled_at, p.poll_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS distinct_trades
FROM trade_polls p LEFT JOIN new n USING (poll_id)"""
)

POLL_ID_GAPS_SQL = (
    POLL_ELEMENTS_SQL
    + """,
per_poll AS (
  SELECT poll_id, symbol, polled_at, min(TRY_CAST(trade_id AS BIGINT)) AS min_id,
    max(TRY_CAST(trade_id AS BIGINT)) AS max_id
  FROM valid WHERE exchange_name = 'binance' GROUP BY ALL
),
prev AS (
  SELECT *, max(max_id) OVER (
    PARTITION BY symbol ORDER BY polled_at, poll_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_id
  FROM per_poll
)
SELECT poll_id, symbol, polled_at, prev_max_id, min_id, min_id - prev_max_id - 1 AS missed_ids
FROM prev WHERE min_id > prev_max_id + 1"""
)

# Bars per polling run: runs from gaps between a pair's polls, trades deduplicated within a run.
TAKER_VOLUME_BARS_PER_POLL_RUN_SQL = (
    POLL_ELEMENTS_SQL
    + """,
gaps AS (
  SELECT poll_id, exchange_name, symbol, polled_at,
    CASE WHEN lag(polled_at) OVER w IS NULL
      OR epoch_us(polled_at) - epoch_us(lag(polled_at) OVER w) > 60000000 THEN poll_id END AS opens
  FROM trade_polls
  WINDOW w AS (PARTITION BY exchange_name, symbol ORDER BY polled_at, poll_id)
),
runs AS (
  SELECT poll_id, last_value(opens IGNORE NULLS) OVER (
    PARTITION BY exchange_name, symbol ORDER BY polled_at, poll_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM gaps
),
run_trades AS (
  SELECT v.*, r.run_id,
    row_number() OVER (
      PARTITION BY v.exchange_name, v.symbol, r.run_id, v.trade_id,
        CASE WHEN v.trade_id IS NULL THEN v.event_time END,
        CASE WHEN v.trade_id IS NULL THEN v.taker_side END,
        CASE WHEN v.trade_id IS NULL THEN v.qty END,
        CASE WHEN v.trade_id IS NULL THEN v.price END
      ORDER BY v.polled_at, v.poll_id, v.position) AS run_rn
  FROM valid v JOIN runs r USING (poll_id)
),
measured AS (
  SELECT exchange_name, symbol, run_id, time_kst, taker_side AS side, qty AS measure
  FROM run_trades WHERE run_rn = 1
)"""
    + feed_plans.overlap_bars_sql("exchange_name, symbol, run_id")
    + """
SELECT exchange_name, symbol, run_id, timestamp, taker_buy_volume, taker_sell_volume FROM bars"""
)

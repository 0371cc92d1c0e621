"""Jobs that read markets from taker volume: USD totals, toxicity, lead over price, completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from takerflow.operators import bars, markets, polls
from takerflow.plans.feed import DEDUP_FEED_SQL, distinct_feed_trades
from takerflow.plans.polls import POLL_ELEMENTS_SQL, TAKER_VOLUME_BARS_FROM_POLLS_SQL
from takerflow.sources import tables


def market_taker_volume_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taker volume of each coin in USD over all exchanges, whose own bars use different units."""
    columns = ("exchange_name", "symbol", "time_kst", "side", "qty", "price", "quote_qty")
    return markets.market_taker_volume_usd(distinct_feed_trades(spark, tables_dir, columns))


def order_flow_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-sidedness of takers over buckets of equal volume, a warning sign before sharp moves."""
    columns = ("msg_id", "exchange_name", "symbol", "event_time", "side", "qty")
    return markets.order_flow_toxicity(distinct_feed_trades(spark, tables_dir, columns))


def taker_imbalance_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether taker imbalance runs ahead of price, for lags of 1 to 10 minutes."""
    columns = ("msg_id", "exchange_name", "symbol", "event_time", "time_kst", "side", "qty", "price")
    return markets.taker_imbalance_lead(distinct_feed_trades(spark, tables_dir, columns))


def poll_bar_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars made from polls, with how much of each minute the polls saw."""
    landed = tables.trade_polls(spark, tables_dir)
    made = bars.taker_volume_bars(polls.distinct_poll_trades(landed))
    return markets.seen_per_bar(made, markets.seen_stretches(landed, polls.normalize_poll_trades(landed)))


MARKET_TAKER_VOLUME_USD_SQL = (
    "WITH "
    + DEDUP_FEED_SQL
    + """,
valued AS (
  SELECT regexp_replace(symbol, 'USDT?$', '') AS name, date_trunc('minute', time_kst) AS timestamp,
    exchange_name, side,
    CASE WHEN exchange_name = 'binance' THEN CAST(quote_qty AS DECIMAL(38,16))
      WHEN exchange_name = 'bybit' AND symbol LIKE '%USDT'
        THEN CAST(qty AS DECIMAL(18,8)) * CAST(price AS DECIMAL(19,8))
      ELSE CAST(qty AS DECIMAL(38,16)) END AS usd
  FROM trades WHERE symbol LIKE '%USD' OR symbol LIKE '%USDT'
)
SELECT CASE WHEN name = 'XBT' THEN 'BTC' ELSE name END AS coin, timestamp,
  CAST(coalesce(sum(usd) FILTER (WHERE side = 'Buy'), 0) AS DOUBLE) AS taker_buy_usd,
  CAST(coalesce(sum(usd) FILTER (WHERE side = 'Sell'), 0) AS DOUBLE) AS taker_sell_usd,
  count(DISTINCT exchange_name) AS exchanges
FROM valued WHERE usd IS NOT NULL GROUP BY ALL"""
)

# Amounts as whole hundred-millionths, so that cutting the volume line needs integers only.
ORDER_FLOW_TOXICITY_SQL = (
    "WITH "
    + DEDUP_FEED_SQL
    + """,
sized AS (
  SELECT exchange_name, symbol, event_time, msg_id, side, CAST(qty * 100000000 AS HUGEINT) AS q
  FROM trades WHERE qty > 0
),
line AS (
  SELECT *, CAST(sum(q) OVER (PARTITION BY exchange_name, symbol ORDER BY event_time, msg_id
      ROWS UNBOUNDED PRECEDING) AS HUGEINT) AS e,
    CAST(sum(q) OVER (PARTITION BY exchange_name, symbol) AS HUGEINT) // 100 AS v
  FROM sized
),
cut AS (
  SELECT l.*, b.bucket,
    least(e, b.bucket * v) - greatest(e - q, (b.bucket - 1) * v) AS part
  FROM line l JOIN (SELECT CAST(range AS INTEGER) AS bucket FROM range(1, 101)) b
    ON l.e > (b.bucket - 1) * v AND l.e - l.q < b.bucket * v
  WHERE v > 0
),
buckets AS (
  SELECT exchange_name, symbol, bucket, v, min(event_time) FILTER (WHERE e >= bucket * v) AS end_time,
    coalesce(sum(part) FILTER (WHERE side = 'Buy'), 0) AS buy,
    coalesce(sum(part) FILTER (WHERE side = 'Sell'), 0) AS sell
  FROM cut GROUP BY ALL
)
SELECT exchange_name, symbol, bucket, end_time, CAST(buy AS DOUBLE) / 1e8 AS taker_buy_volume,
  CAST(sell AS DOUBLE) / 1e8 AS taker_sell_volume,
  CASE WHEN bucket >= 50 THEN CAST(sum(abs(buy - sell)) OVER (PARTITION BY exchange_name, symbol
    ORDER BY bucket ROWS 49 PRECEDING) AS DOUBLE) / (50 * CAST(v AS DOUBLE)) END AS toxicity
FROM buckets"""
)

TAKER_IMBALANCE_LEAD_SQL = (
    "WITH "
    + DEDUP_FEED_SQL
    + """,
minutes AS (
  SELECT exchange_name, symbol, date_trunc('minute', time_kst) AS ts,
    CAST(coalesce(sum(qty) FILTER (WHERE side = 'Buy'), 0) AS DOUBLE) AS buy,
    CAST(coalesce(sum(qty) FILTER (WHERE side = 'Sell'), 0) AS DOUBLE) AS sell,
    CAST(last(price ORDER BY event_time, msg_id) FILTER (WHERE price IS NOT NULL) AS DOUBLE) AS close
  FROM trades GROUP BY ALL
),
observed AS (
  SELECT a.exchange_name, a.symbol, CAST(date_diff('minute', a.ts, b.ts) AS INTEGER) AS lag,
    (a.buy - a.sell) / (a.buy + a.sell) AS x, b.close / a.close - 1 AS y
  FROM minutes a JOIN minutes b ON a.exchange_name = b.exchange_name AND a.symbol = b.symbol
    AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 10 MINUTE
  WHERE a.buy + a.sell > 0 AND a.close > 0 AND b.close IS NOT NULL
)
SELECT exchange_name, symbol, lag, count(*) AS observations,
  CASE WHEN max(x) - min(x) > 1e-12 AND max(y) - min(y) > 1e-12 THEN corr(x, y) END AS correlation
FROM observed GROUP BY ALL"""
)

# A minute is seen between the polls' borders within it: each piece between two borders is seen or not.
POLL_BAR_COMPLETENESS_SQL = (
    POLL_ELEMENTS_SQL
    + """,
bars AS ("""
    + TAKER_VOLUME_BARS_FROM_POLLS_SQL
    + """),
seen AS (
  SELECT p.exchange_name, p.symbol, epoch_us(min(v.event_time)) + 32400000000 AS s,
    epoch_us(p.polled_at) + 32400000000 AS e
  FROM trade_polls p JOIN valid v USING (poll_id)
  GROUP BY p.poll_id, p.exchange_name, p.symbol, p.polled_at
),
inside AS (
  SELECT b.exchange_name, b.symbol, b.timestamp, greatest(s, epoch_us(b.timestamp)) AS s,
    least(e, epoch_us(b.timestamp) + 60000000) AS e
  FROM bars b JOIN seen USING (exchange_name, symbol)
  WHERE s < epoch_us(b.timestamp) + 60000000 AND e > epoch_us(b.timestamp) AND s < e
),
borders AS (
  SELECT exchange_name, symbol, timestamp, s AS edge FROM inside
  UNION SELECT exchange_name, symbol, timestamp, e FROM inside
),
pieces AS (
  SELECT *, lead(edge) OVER (PARTITION BY exchange_name, symbol, timestamp ORDER BY edge) AS until FROM borders
),
totals AS (
  SELECT exchange_name, symbol, timestamp, sum(until - edge) AS us FROM pieces p
  WHERE EXISTS (SELECT 1 FROM inside i WHERE i.exchange_name = p.exchange_name AND i.symbol = p.symbol
    AND i.timestamp = p.timestamp AND i.s <= p.edge AND i.e >= p.until)
  GROUP BY ALL
)
SELECT b.*, CAST(coalesce(t.us, 0) // 1000 AS BIGINT) AS seen_ms
FROM bars b LEFT JOIN totals t USING (exchange_name, symbol, timestamp)"""
)

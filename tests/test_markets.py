"""Market jobs over small cases worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from takerflow.operators import markets

TRADES = (
    "msg_id bigint, exchange_name string, symbol string, event_time timestamp, time_kst timestamp_ntz, "
    "side string, qty decimal(28,8), price decimal(28,8), quote_qty decimal(28,8)"
)
START = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


def trades(spark, rows):
    """``rows``: (exchange, symbol, seconds after the start, side, qty, price, quote_qty)."""
    made = []
    for i, (exchange, symbol, after, side, *amounts) in enumerate(rows):
        at = START + dt.timedelta(seconds=after)
        made.append((i, exchange, symbol, at, at.replace(tzinfo=None), side, *(a and Decimal(a) for a in amounts)))
    return spark.createDataFrame(made, TRADES)


def test_units_of_all_exchanges_meet_in_usd(spark):
    rows = [
        ("binance", "BTCUSDT", 1, "Buy", "2", "10", "20.5"),
        ("binance", "BTCUSDT", 2, "Buy", "2", "10", None),  # no quote amount, no value
        ("bybit", "BTCUSDT", 3, "Sell", "0.00000001", "0.00000001", None),
        ("bybit", "BTCUSD", 4, "Sell", "7", "10", None),
        ("bitmex", "XBTUSD", 5, "Buy", "3", None, None),
        ("bitmex", "ETHXBT", 5, "Buy", "3", "1", None),  # not traded in USD
        ("bybit", "BIGUSDT", 6, "Buy", "99999999999999999999", "99999999999999999999", None),
    ]
    found = {r.coin: tuple(r)[2:] for r in markets.market_taker_volume_usd(trades(spark, rows)).collect()}
    assert found == {"BTC": (23.5, 7.0000000000000001, 3), "BIG": (1e40, 0.0, 1)}


def test_a_large_trade_fills_many_buckets(spark):
    rows = [
        ("bybit", "A", 0, "Buy", "30", None, None),
        ("bybit", "A", 61, "Sell", "69.5", None, None),
        ("bybit", "A", 61, "Buy", "0.50000099", None, None),  # what is left over fills no bucket
        ("bybit", "B", 0, "Buy", "0.00000099", None, None),  # too little to cut
    ]
    buckets = markets.order_flow_toxicity(trades(spark, rows)).orderBy("bucket").collect()
    assert [r.bucket for r in buckets] == list(range(1, 101))
    assert {r.symbol for r in buckets} == {"A"}
    assert [(r.taker_buy_volume, r.taker_sell_volume) for r in buckets[29:31]] == [(1.0, 0.0), (0.0, 1.0)]
    assert (buckets[99].taker_buy_volume, buckets[99].taker_sell_volume) == (0.5, 0.5)
    assert buckets[48].toxicity is None
    assert [r.toxicity for r in buckets[49:]] == [1.0] * 50 + [0.98]
    assert buckets[0].end_time < buckets[30].end_time


def test_imbalance_that_leads_price(spark):
    prices = [100, 110, 99, 108.9, 98.01, 107.811]
    rows = []
    for minute, price in enumerate(prices):
        sides = ("3", "1") if minute % 2 == 0 else ("1", "3")
        rows += [("bybit", "A", 60 * minute + i, side, qty, str(price), None) for i, (side, qty) in enumerate(zip(("Buy", "Sell"), sides))]
    rows.append(("bybit", "A", 60 * 60, "Buy", "1", "5", None))  # too far away to follow anything
    found = {r.lag: r for r in markets.taker_imbalance_lead(trades(spark, rows)).collect()}
    assert [found[lag].observations for lag in sorted(found)] == [5, 4, 3, 2, 1]
    assert abs(found[1].correlation - 1) < 1e-9
    assert found[5].correlation is None


def test_time_seen_counts_once(spark):
    minute = 60_000_000
    bar = "exchange_name string, symbol string, timestamp timestamp_ntz, taker_buy_volume double"
    bars = spark.createDataFrame([("e", "s", dt.datetime(1970, 1, 1, 0, m), 1.0) for m in range(4)], bar)
    polls = spark.createDataFrame(
        [(i, "e", symbol, dt.datetime.fromtimestamp(end, dt.timezone.utc)) for i, symbol, end in
         [(1, "s", 40), (2, "s", 50), (3, "s", 130), (4, "other", 200), (5, "s", 1)]],
        "poll_id bigint, exchange_name string, symbol string, polled_at timestamp",
    )
    first = spark.createDataFrame(
        [(i, dt.datetime.fromtimestamp(start, dt.timezone.utc)) for i, start in [(1, 10), (2, 30), (3, 59.9995), (4, 0), (5, 2)]],
        "poll_id bigint, event_time timestamp",
    )
    stretches = markets.seen_stretches(polls, first)
    korean = stretches.selectExpr("exchange_name", "symbol", *(f"{c} - {9 * 60 * minute} as {c}" for c in ("start", "end")))
    seen = markets.seen_per_bar(bars, korean).orderBy("timestamp").collect()
    assert [r.seen_ms for r in seen] == [40_000, 60_000, 10_000, 0]

"""Small cases worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import bar_rows, feed_rows, request_rows, utc
from takerflow.operators import bars, feed, serving, store


def message(msg_id, trade_id, second, price, **more):
    when = utc(2030, 1, 1, 0, 0, second)
    return {
        "msg_id": msg_id, "exchange_name": "binance", "symbol": "S", "trade_id": str(trade_id),
        "trade_time": str(int(when.timestamp() * 1000)), "is_buyer_maker": False, "qty": "1",
        "price": price, "quote_qty": "1", "received_at": when,
    } | more


MESSAGES = [
    message(1, 10, 5, "3"),
    message(2, 11, 5, "7"),
    message(3, 12, 50, "2", is_buyer_maker=True),
    message(4, 10, 5, "3"),  # redelivery
    message(5, 13, 59, None),
]


def test_candles(spark):
    row = bars.minute_price_candles(feed.dedup_feed_trades(feed_rows(spark, MESSAGES))).first()
    assert [row[c] for c in ("open", "high", "low", "close")] == [Decimal(n) for n in (3, 7, 2, 2)]
    assert row["trades"] == 3


def test_epoch_times_with_leading_zeros(spark):
    rows = [message(1, 1, 0, "1", trade_time="0001617893890100")]
    row = feed.normalize_feed_trades(feed_rows(spark, rows)).first()
    assert row["time_kst"] == dt.datetime(2021, 4, 8, 23, 58, 10)


def bar(minute, buy, sell, hour=0):
    return {
        "exchange_name": "bybit", "symbol": "S", "timestamp": dt.datetime(2030, 1, 1, hour, minute),
        "taker_buy_volume": buy, "taker_sell_volume": sell, "created_at": utc(2030, 1, 2),
    }


BARS = [bar(0, 1.0, None), bar(1, 2.0, None), bar(0, 4.0, 8.0, hour=5)]


def test_hours_and_days(spark):
    found = {(r["unit"], r["period_start"].hour): r[4:] for r in store.volume_by_period(bar_rows(spark, BARS)).collect()}
    assert found == {("hour", 0): (3.0, None, 2), ("hour", 5): (4.0, 8.0, 1), ("day", 0): (7.0, 8.0, 3)}


def test_a_request_in_milliseconds_does_not_stop_the_others(spark):
    day = int(utc(2029, 12, 31, 15).timestamp())
    requests = [
        {"request_id": 1, "requested_at": utc(2030, 1, 3), "exchange": "bybit", "from_ts": day, "to_ts": day + 60},
        {"request_id": 2, "requested_at": utc(2030, 1, 3), "exchange": "bybit", "from_ts": day * 1000, "to_ts": 10**18},
    ]
    answers = serving.serve_bar_requests(request_rows(spark, requests), bar_rows(spark, BARS))
    assert sorted((r["request_id"], r["rank"], r["taker_buy_volume"]) for r in answers.collect()) == [(1, 1, 2.0), (1, 2, 1.0)]


def test_exported_times_do_not_follow_the_session_zone(spark):
    stored = bar_rows(spark, [bar(30, 1.0, 2.0, hour=2) | {"timestamp": dt.datetime(2030, 3, 10, 2, 30)}])
    at = int(utc(2030, 3, 9, 17, 30).timestamp())
    requests = request_rows(spark, [{"request_id": 1, "requested_at": utc(2030, 3, 11), "exchange": "bybit", "from_ts": at, "to_ts": at}])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        payload = serving.export_bar_requests_json(requests, stored).first()["payload"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert "2030-03-10 02:30:00.000000" in payload

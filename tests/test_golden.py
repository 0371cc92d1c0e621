"""Hand-worked cases: dedup keys, zero-fill, alignment, overlapping loads and range requests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import bar_rows, poll_rows, request_rows, utc
from takerflow.operators import bars, polls, serving, store
from takerflow.sources.polls import payload_classes

KST = dt.timedelta(hours=9)

# BitMEX trades without ids around KST midnight: (UTC time text, side, size, polls holding it).
BITMEX_TRADES = [
    ("2021-04-08T14:58:10.100Z", "Buy", 100, (1,)),
    ("2021-04-08T14:58:10.900Z", "Buy", 100, (1,)),
    ("2021-04-08T14:59:05Z", "Sell", 50, (1, 2)),
    ("2021-04-08T14:59:59.999Z", "Buy", 200, (1, 2)),
    ("2021-04-08T15:01:00.000Z", "Buy", 300, (2,)),
    ("2021-04-08T15:01:30.5Z", "Sell", 70, (2,)),
    ("2021-04-08T15:02:00Z", "Sell", 10, (2,)),
]


def bitmex_polls(spark):
    rows = []
    for poll in (1, 2):
        body = [
            {"timestamp": t, "symbol": "XBTUSD", "side": s, "size": q, "price": 58000, "tickDirection": "PlusTick"}
            for t, s, q, held in BITMEX_TRADES
            if poll in held
        ]
        rows.append(
            {"poll_id": poll, "exchange_name": "bitmex", "symbol": "XBTUSD",
             "polled_at": utc(2021, 4, 8, 15, 0, poll), "http_status": 200, "body_json": body}
        )
    return poll_rows(spark, rows)


def kst(y, mo, d, h, mi):
    return dt.datetime(y, mo, d, h, mi)


def _bars(df):
    return sorted((r.timestamp, r.taker_buy_volume, r.taker_sell_volume) for r in df.collect())


def test_default_bars_fill_gaps_and_keep_the_overlap(spark):
    trades = polls.distinct_poll_trades(bitmex_polls(spark))
    assert _bars(bars.taker_volume_bars(trades)) == [
        (kst(2021, 4, 8, 23, 59), 200.0, 50.0),
        (kst(2021, 4, 9, 0, 0), 0.0, 0.0),
        (kst(2021, 4, 9, 0, 1), 300.0, 70.0),
    ]


def test_as_coded_bars_pair_series_by_position(spark):
    trades = polls.dedup_poll_trades_projected(bitmex_polls(spark))
    assert _bars(bars.taker_volume_bars_positional(trades)) == [
        (kst(2021, 4, 8, 23, 58), 100.0, 50.0),
        (kst(2021, 4, 8, 23, 59), 200.0, 0.0),
        (kst(2021, 4, 9, 0, 0), 0.0, 70.0),
        (kst(2021, 4, 9, 0, 1), 300.0, 10.0),
    ]


def test_running_distinct_counts(spark):
    landed = bitmex_polls(spark)
    default = sorted((r.poll_id, r.new_trades, r.distinct_trades) for r in polls.poll_progress(landed).collect())
    coded = sorted((r.poll_id, r.distinct_trades) for r in polls.poll_progress_projected(landed).collect())
    assert default == [(1, 4, 4), (2, 3, 7)]
    assert coded == [(1, 3), (2, 6)]


def test_one_sided_or_disjoint_spans_give_no_bars(spark):
    rows = [
        {"poll_id": 1, "exchange_name": "bitmex", "symbol": "XBTUSD", "polled_at": utc(2021, 4, 8, 15),
         "body_json": [
             {"timestamp": "2021-04-08T14:00:00Z", "side": "Buy", "size": 1, "price": 1},
             {"timestamp": "2021-04-08T14:05:00Z", "side": "Buy", "size": 1, "price": 1},
             {"timestamp": "2021-04-08T14:10:00Z", "side": "Sell", "size": 1, "price": 1},
         ]},
        {"poll_id": 2, "exchange_name": "bitmex", "symbol": "ETHUSD", "polled_at": utc(2021, 4, 8, 15),
         "body_json": [{"timestamp": "2021-04-08T14:00:00Z", "side": "Buy", "size": 1, "price": 1}]},
    ]
    trades = polls.distinct_poll_trades(poll_rows(spark, rows))
    assert bars.taker_volume_bars(trades).count() == 0


def test_payload_classes_and_rejects(spark):
    rows = [
        {"poll_id": 1, "exchange_name": "binance", "symbol": "BTCUSDT", "polled_at": utc(2021, 4, 8), "body": " [] "},
        {"poll_id": 2, "exchange_name": "binance", "symbol": "BTCUSDT", "polled_at": utc(2021, 4, 8), "body": '{"code":-1003,"msg":"Too many requests"}'},
        {"poll_id": 3, "exchange_name": "binance", "symbol": "BTCUSDT", "polled_at": utc(2021, 4, 8), "body": "<html><body>502</body></html>"},
        {"poll_id": 4, "exchange_name": "bybit", "symbol": "BTCUSD", "polled_at": utc(2021, 4, 8), "body": '{"ret_code":0,"result":null}'},
        {"poll_id": 5, "exchange_name": "bybit", "symbol": "BTCUSD", "polled_at": utc(2021, 4, 8), "body": None},
        {"poll_id": 6, "exchange_name": "binance", "symbol": "BTCUSDT", "polled_at": utc(2021, 4, 8), "body": '[{"id":1,"qty":"0.1"'},
        {"poll_id": 7, "exchange_name": "binance", "symbol": "BTCUSDT", "polled_at": utc(2021, 4, 8),
         "body": '[{"id":1,"price":"1","qty":"0.00001","quoteQty":"0.00001","time":1617893890100,"isBuyerMaker":false},'
                 ' {"id":2,"price":"1","qty":"1","time":1617893890100,"isBuyerMaker":null},'
                 ' {"id":3,"price":"1","qty":"1,000","time":1617893890100,"isBuyerMaker":true},'
                 ' {"id":4,"price":"1","qty":"1","time":"1.6e12","isBuyerMaker":true}]'},
        {"poll_id": 8, "exchange_name": "bybit", "symbol": "BTCUSD", "polled_at": utc(2021, 4, 8),
         "body": '{"result":[{"id":"a","time":"2021-04-08T14:58:10Z","side":"Buy","qty":100},'
                 '{"id":"b","time":"2021-04-08T14:58:10Z","side":"Buy","qty":100},'
                 '{"id":"c","time":"2021-04-08T14:58:10Z","side":"buy","qty":100}]}'},
    ]
    landed = poll_rows(spark, rows)
    classes = {r.poll_id: (r.payload_class, r.n_elements) for r in payload_classes(landed).collect()}
    assert classes == {
        1: ("empty", 0), 2: ("error", 0), 3: ("malformed", 0), 4: ("error", 0),
        5: ("missing", 0), 6: ("malformed", 0), 7: ("trades", 4), 8: ("trades", 3),
    }
    rejects = {(r.poll_id, r.position): r.reason for r in polls.rejected_poll_records(landed).collect()}
    assert rejects == {
        (2, None): "error", (3, None): "malformed", (4, None): "error", (5, None): "missing",
        (6, None): "malformed", (7, 1): "bad_side", (7, 2): "bad_qty", (7, 3): "bad_time", (8, 2): "bad_side",
    }
    trades = polls.normalize_poll_trades(landed).orderBy("poll_id", "position").collect()
    assert [(t.poll_id, t.position, t.side, str(t.qty)) for t in trades] == [
        (7, 0, "Buy", "0.00001000"), (8, 0, "Buy", "100.00000000"), (8, 1, "Buy", "100.00000000"),
    ]
    # Two Bybit trades differing only in id stay two trades under both keys.
    assert polls.dedup_poll_trades(landed).where(F.col("exchange_name") == "bybit").count() == 2
    assert polls.dedup_poll_trades_projected(landed).where(F.col("exchange_name") == "bybit").count() == 2


def test_overlapping_loads_resolve_to_latest(spark):
    def minute(m):
        return dt.datetime(2021, 4, 8, 10, m)

    loads = [(0, 1, 1.0), (1, 1, 2.0), (1, 2, 3.0), (2, 2, 4.0), (2, 3, 5.0)]
    stored = bar_rows(spark, [
        {"exchange_name": "bitmex", "symbol": "XBTUSD", "timestamp": minute(m), "taker_buy_volume": v,
         "taker_sell_volume": v, "created_at": utc(2021, 4, 8, load)}
        for m, load, v in loads
    ])
    latest = sorted((r.timestamp.minute, r.taker_buy_volume) for r in store.latest_bars(stored).collect())
    assert latest == [(0, 1.0), (1, 3.0), (2, 5.0)]
    dups = sorted((r.timestamp.minute, r.versions) for r in store.duplicated_minutes(stored).collect())
    assert dups == [(1, 2), (2, 2)]
    assert store.latest_bars(store.latest_bars(stored)).count() == 3
    superseded = sorted((r.timestamp.minute, r.created_at.hour) for r in store.superseded_bar_rows(stored).collect())
    assert superseded == [(1, 1), (2, 2)]


@pytest.fixture
def five_minutes(spark):
    rows = []
    for venue in ("binance", "bitmex", "bybit"):
        for m in range(5):
            rows.append({"exchange_name": venue, "symbol": "S", "timestamp": dt.datetime(2021, 4, 8, 10, m),
                         "taker_buy_volume": float(m), "taker_sell_volume": 1.0, "created_at": utc(2021, 4, 8)})
    return bar_rows(spark, rows)


def _request(spark, exchange, limit=None, lo=1617843660, hi=1617843720):
    return request_rows(spark, [{"request_id": 1, "requested_at": utc(2021, 4, 9), "exchange": exchange,
                                 "from_ts": lo, "to_ts": hi, "row_limit": limit}])


def test_range_requests(spark, five_minutes):
    one = serving.latest_bars_one_exchange(_request(spark, "bybit"), five_minutes).orderBy("rank").collect()
    assert [r.timestamp.minute for r in one] == [2, 1]
    assert serving.latest_bars_all_exchanges(_request(spark, "all_exchange"), five_minutes).count() == 6
    coded = serving.latest_bars_all_exchanges_as_coded(_request(spark, "all_exchange", 100), five_minutes)
    counts = {r.exchange_name: r["count"] for r in coded.groupBy("exchange_name").count().collect()}
    assert counts == {"binance": 5, "bitmex": 5, "bybit": 2}
    for limit in (9, 101):
        assert serving.latest_bars_all_exchanges_as_coded(_request(spark, "all_exchange", limit), five_minutes).count() == 10
    reversed_bounds = _request(spark, "bybit", lo=1617843720, hi=1617843660)
    assert serving.latest_bars_one_exchange(reversed_bounds, five_minutes).count() == 0
    assert serving.serve_bar_requests(_request(spark, "Bybit"), five_minutes).count() == 0


def test_export_is_one_json_array_per_request(spark, five_minutes):
    import json

    out = serving.export_bar_requests_json(_request(spark, "bybit"), five_minutes).collect()
    assert len(out) == 1
    payload = json.loads(out[0].payload)
    assert payload == [
        ["bybit", "S", "2021-04-08 10:02:00.000000", 2.0, 1.0, "2021-04-08 09:00:00.000000"],
        ["bybit", "S", "2021-04-08 10:01:00.000000", 1.0, 1.0, "2021-04-08 09:00:00.000000"],
    ]
    empty = serving.export_bar_requests_json(_request(spark, "bybit", lo=0, hi=1), five_minutes).collect()
    assert json.loads(empty[0].payload) == []


def test_unknown_exchange_name_is_an_error(spark, five_minutes):
    with pytest.raises(ValueError):
        store.bars_for_exchange(five_minutes, "okx")
    assert store.bars_for_exchange(five_minutes, "all_exchange").count() == 15


def test_bars_per_polling_run(spark):
    """Two bursts of the same pair, an hour apart, are filled and trimmed separately."""
    def body(minute_offset):
        base = 14 * 60 + minute_offset
        return [
            {"timestamp": f"2021-04-08T{base // 60:02d}:{base % 60:02d}:00Z", "side": "Buy", "size": 1, "price": 1},
            {"timestamp": f"2021-04-08T{base // 60:02d}:{base % 60 + 2:02d}:00Z", "side": "Sell", "size": 2, "price": 1},
            {"timestamp": f"2021-04-08T{base // 60:02d}:{base % 60 + 3:02d}:00Z", "side": "Buy", "size": 4, "price": 1},
        ]

    rows = [
        {"poll_id": 1, "exchange_name": "bitmex", "symbol": "XBTUSD", "polled_at": utc(2021, 4, 8, 14, 5), "body_json": body(0)},
        {"poll_id": 2, "exchange_name": "bitmex", "symbol": "XBTUSD", "polled_at": utc(2021, 4, 8, 14, 5, 2), "body_json": body(0)},
        {"poll_id": 3, "exchange_name": "bitmex", "symbol": "XBTUSD", "polled_at": utc(2021, 4, 8, 15, 5), "body_json": body(60)},
    ]
    landed = poll_rows(spark, rows)
    runs = sorted((r.poll_id, r.run_id) for r in polls.poll_runs(landed).collect())
    assert runs == [(1, 1), (2, 1), (3, 3)]
    trades = polls.distinct_poll_trades_per_run(landed)
    out = sorted(
        (r.run_id, r.timestamp.hour, r.timestamp.minute, r.taker_buy_volume, r.taker_sell_volume)
        for r in bars.taker_volume_bars(trades, keys=("exchange_name", "symbol", "run_id")).collect()
    )
    # Each run: buys at :00 and :03, a sell at :02 -> both sides overlap at :02 alone.
    assert out == [(1, 23, 2, 0.0, 2.0), (3, 0, 2, 0.0, 2.0)]
    single = polls.distinct_poll_trades(landed)
    # Over all polls together the overlap runs from 14:02 to 15:02 UTC.
    assert bars.taker_volume_bars(single).count() == 61


def test_trades_carry_their_exchange_code(spark):
    from builders import feed_rows

    from takerflow.operators.feed import with_exchange_code

    # Made-up messages, one per venue plus an unknown one.
    rows = [{"msg_id": i, "exchange_name": name, "symbol": "S"} for i, name in enumerate(("binance", "bitmex", "bybit", "okx"))]
    tagged = {r.exchange_name: r.exch_id for r in with_exchange_code(feed_rows(spark, rows)).collect()}
    assert tagged == {"binance": "01", "bitmex": "02", "bybit": "03", "okx": None}


def test_raw_response_files_read_as_polls(spark, scratch):
    import json
    import os

    from takerflow.sources.polls import read_response_files

    # Made-up Binance responses, one file each, as an HTTP client would land them.
    folder = os.path.join(scratch, "responses")
    os.makedirs(folder)
    bodies = [
        [{"id": 1, "price": "1", "qty": "0.5", "quoteQty": "0.5", "time": 1617893890100, "isBuyerMaker": False}],
        {"code": -1003, "msg": "Too many requests"},
    ]
    for i, body in enumerate(bodies):
        with open(os.path.join(folder, f"poll-{i}.json"), "w") as handle:
            json.dump(body, handle, indent=2)
    landed = read_response_files(spark, folder, "binance", "BTCUSDT")
    classes = sorted(r.payload_class for r in payload_classes(landed).collect())
    assert classes == ["error", "trades"]
    trades = polls.normalize_poll_trades(landed).collect()
    assert [(t.trade_id, t.side, str(t.qty)) for t in trades] == [("1", "Buy", "0.50000000")]


def test_as_coded_all_exchange_ignores_bounds_for_two_venues(spark, five_minutes):
    reversed_bounds = _request(spark, "all_exchange", 100, lo=1617843720, hi=1617843660)
    coded = serving.latest_bars_all_exchanges_as_coded(reversed_bounds, five_minutes)
    counts = {r.exchange_name: r["count"] for r in coded.groupBy("exchange_name").count().collect()}
    assert counts == {"binance": 5, "bitmex": 5}
    assert serving.latest_bars_all_exchanges(reversed_bounds, five_minutes).count() == 0
    ranks = [r.rank for r in coded.orderBy("rank").collect()]
    assert ranks == list(range(1, 11))


def test_multi_day_ranges_match_a_direct_ranking(spark):
    """Sparse bars over five days; wide requests must cut by day, then hour, without losing rows."""
    from pyspark.sql import Window

    rows = []
    for day in range(5):
        for minute in range(0, 24 * 60, 37):
            when = dt.datetime(2021, 4, 1 + day) + dt.timedelta(minutes=minute)
            for venue in ("binance", "bybit"):
                rows.append({"exchange_name": venue, "symbol": "S", "timestamp": when, "taker_buy_volume": float(minute),
                             "taker_sell_volume": 1.0, "created_at": utc(2021, 4, 10)})
    stored = bar_rows(spark, rows)
    base = 1617202800  # 2021-04-01 00:00 Korean time, as epoch seconds
    requests = request_rows(spark, [
        {"request_id": i, "requested_at": utc(2021, 4, 10), "exchange": ex, "from_ts": base + lo * 3600,
         "to_ts": base + hi * 3600 + 1799, "row_limit": limit}
        for i, (ex, lo, hi, limit) in enumerate([
            ("binance", 0, 119, 100), ("bybit", 5, 70, 40), ("all_exchange", 0, 119, 100),
            ("binance", 30, 31, 100), ("bybit", 100, 20, 10),
        ])
    ])
    got = serving.serve_bar_requests(requests, stored)
    bounds = serving.request_bounds(requests).where("valid")
    matched = bounds.join(stored, (F.col("timestamp").between(F.col("lo_kst"), F.col("hi_kst")))
                          & ((F.col("exchange") == "all_exchange") | (F.col("exchange") == F.col("exchange_name"))))
    w = Window.partitionBy("request_id").orderBy(
        F.col("timestamp").desc(), F.col("exchange_name"), F.col("symbol"), F.col("created_at").desc(),
        F.col("taker_buy_volume"), F.col("taker_sell_volume"))
    direct = matched.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("effective_limit"))
    key = ["request_id", "rank", "exchange_name", "timestamp"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, direct.select(*key).collect()))
    assert got.count() > 200

"""Keeping the bar store complete: gaps, repairs, polling runs, and the copy in SQL tables."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from builders import bar_rows, feed_rows, poll_rows, utc
from takerflow.operators import bars, feed, store
from takerflow.plans import ingest

PAIR = {"exchange_name": "bybit", "symbol": "BTCUSD"}


def _trade(msg_id: int, when: dt.datetime, side: str, qty: str = "1", received=None) -> dict:
    # Made-up Bybit messages; times are UTC, nine hours behind the Korean minutes of the bars.
    return PAIR | {
        "msg_id": msg_id, "trade_id": f"t{msg_id}", "trade_time": f"{when:%Y-%m-%dT%H:%M:%SZ}",
        "side": side, "qty": qty, "price": "1", "received_at": received or when,
    }


def _bar(*minute: int, created=utc(2021, 1, 2), buy: float | None = 1.0) -> dict:
    return PAIR | {"timestamp": dt.datetime(*minute), "taker_buy_volume": buy, "taker_sell_volume": 1.0, "created_at": created}


def _trades(spark, rows):
    return feed.dedup_feed_trades(feed_rows(spark, rows)).drop("copies")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_gaps_of_any_length_count_their_trades(spark):
    stored = bar_rows(spark, [_bar(2011, 1, 1, 9, 0), _bar(2011, 1, 1, 9, 1, buy=None), _bar(2021, 1, 1, 9, 5), _bar(2021, 1, 1, 9, 7), _bar(2021, 1, 1, 9, 7)])
    trades = _trades(spark, [
        _trade(1, utc(2011, 1, 1, 0, 1, 59), "Buy"), _trade(2, utc(2011, 1, 1, 0, 2, 0), "Buy"),
        _trade(3, utc(2016, 1, 1), "Sell"), _trade(4, utc(2021, 1, 1, 0, 4, 59), "Buy"),
        _trade(5, utc(2021, 1, 1, 0, 5), "Buy"), _trade(6, utc(2030, 1, 1), "Buy"), _trade(7, utc(2001, 1, 1), "Buy"),
    ])
    long = (dt.datetime(2021, 1, 1, 9, 4) - dt.datetime(2011, 1, 1, 9, 2)) // dt.timedelta(minutes=1) + 1
    assert _rows(store.store_gaps(stored, trades)) == [
        (*PAIR.values(), dt.datetime(2011, 1, 1, 9, 2), dt.datetime(2021, 1, 1, 9, 4), long, 3),
        (*PAIR.values(), dt.datetime(2021, 1, 1, 9, 6), dt.datetime(2021, 1, 1, 9, 6), 1, 0),
    ]
    assert store.store_gaps(stored.limit(0), trades).collect() == []


def test_bounds_keep_far_off_trades_out_of_the_series(spark):
    near = [_trade(1, utc(2021, 1, 1), "Buy"), _trade(2, utc(2021, 1, 1, 0, 3), "Sell"), _trade(3, utc(2021, 1, 1, 0, 3), "Buy"), _trade(4, utc(2021, 1, 1), "Sell")]
    far = [_trade(5, utc(9000, 1, 1), "Buy"), _trade(6, utc(9000, 1, 1), "Sell")]
    bounds = ("2021-01-01 00:00:00", "2021-12-31 23:59:00")
    trades = _trades(spark, near + far)
    assert _rows(bars.taker_volume_bars(trades, bounds=bounds)) == _rows(bars.taker_volume_bars(_trades(spark, near)))
    assert bars.zero_filled_side_volume(trades, bounds=bounds).count() == 8


def _landed(spark, folder: str, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_repair_loads_missing_and_stale_minutes_once(spark, scratch):
    late = utc(2021, 1, 3)
    messages = [_trade(i, utc(2021, 1, 1, 0, i // 2), ("Buy", "Sell")[i % 2], received=late if i == 2 else None) for i in range(12)]
    messages.append(messages[6] | {"msg_id": 99, "received_at": late})  # a later copy makes nothing stale
    stored = [_bar(2021, 1, 1, 9, m, buy=7.0) for m in (0, 1, 3, 4)]
    folder = _landed(spark, f"{scratch}/in", trade_feed=feed_rows(spark, messages), bar_loads=bar_rows(spark, stored))
    view = ingest.repair_bar_store(spark, folder, scratch)
    repaired = {r.timestamp.minute: r.taker_buy_volume for r in view.collect()}
    assert repaired == {0: 7.0, 1: 1.0, 2: 1.0, 3: 7.0, 4: 7.0}
    assert view.where("minute(timestamp) = 2").first().created_at.replace(tzinfo=dt.timezone.utc) > late
    assert _rows(ingest.repair_bar_store(spark, folder, scratch)) == _rows(view)


def _poll(poll_id: int, second: int, *trades: tuple[str, str, int]) -> dict:
    # Made-up responses: (id, side, quantity), all traded in one minute.
    result = [{"id": i, "symbol": "BTCUSD", "price": 1, "qty": q, "side": s, "time": "2021-01-01T00:00:30Z"} for i, s, q in trades]
    polled = utc(2021, 1, 1, 0, 1) + dt.timedelta(seconds=second)
    return PAIR | {"poll_id": poll_id, "polled_at": polled, "http_status": 200, "body_json": {"ret_code": 0, "result": result}}


def test_polling_runs_are_loaded_once_and_the_last_one_wins(spark, scratch):
    first = [_poll(1, 0, ("a", "Buy", 1), ("b", "Sell", 1)), _poll(2, 2, ("a", "Buy", 1), ("c", "Buy", 4))]
    second = [_poll(3, 100, ("a", "Buy", 1), ("b", "Sell", 1))]
    stored = bar_rows(spark, [_bar(2021, 1, 1, 9, 0, created=utc(2050, 1, 1)), _bar(2021, 1, 1, 8, 0)])
    one = _landed(spark, f"{scratch}/one", trade_polls=poll_rows(spark, first), bar_loads=stored)
    two = _landed(spark, f"{scratch}/two", trade_polls=poll_rows(spark, first + second), bar_loads=stored)

    def volumes(folder: str) -> dict:
        view = ingest.load_poll_runs_into_bar_store(spark, folder, scratch)
        return {r.timestamp.hour: r.taker_buy_volume for r in view.collect()}

    assert volumes(one) == {8: 1.0, 9: 5.0}
    before = ingest.open_store(spark, one, scratch).manifest()
    assert volumes(one) == {8: 1.0, 9: 5.0}
    assert ingest.open_store(spark, one, scratch).manifest() == before
    assert volumes(two) == {8: 1.0, 9: 1.0}

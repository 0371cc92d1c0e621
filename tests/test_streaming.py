"""The trade stream job over small landed files: dedup across batches, late trades, restart."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from builders import feed_rows, utc
from takerflow import session
from takerflow.operators import bars
from takerflow.schemas import TRADE_POLLS


def _msg(msg_id, trade_id, minute, second, is_buyer_maker, qty, received):
    # Made-up Binance messages; the epoch-millisecond text is the trade time.
    when = utc(2021, 4, 8, 14, minute, second)
    return {
        "msg_id": msg_id, "exchange_name": "binance", "symbol": "BTCUSDT", "trade_id": str(trade_id),
        "trade_time": str(int(when.timestamp() * 1000)), "is_buyer_maker": is_buyer_maker, "qty": qty,
        "price": "58000", "quote_qty": "580", "received_at": received,
    }


FIRST = [
    _msg(1, 100, 0, 5, False, "1", utc(2021, 4, 8, 14, 0, 6)),
    _msg(1, 100, 0, 5, False, "1", utc(2021, 4, 8, 14, 0, 6)),  # replayed landing
    _msg(2, 101, 0, 30, True, "2", utc(2021, 4, 8, 14, 0, 31)),
    {"msg_id": 3, "exchange_name": "binance", "symbol": "BTCUSDT", "trade_id": "102",
     "trade_time": "n/a", "is_buyer_maker": True, "qty": "1", "received_at": utc(2021, 4, 8, 14, 0, 40)},
]
SECOND = [
    _msg(4, 100, 0, 5, False, "1", utc(2021, 4, 11, 9, 0, 0)),  # redelivered days later, as a new message
    FIRST[3],  # a rejected message replayed in a later batch
    _msg(5, 103, 2, 0, False, "4", utc(2021, 4, 8, 14, 3, 1)),
    _msg(6, 104, 0, 50, True, "8", utc(2021, 4, 8, 16, 0, 0)),  # lands two hours late
]


def _land(spark, rows, landing, name, scratch):
    staged = os.path.join(scratch, f"staged-{name}")
    feed_rows(spark, rows).coalesce(1).write.parquet(staged)
    part = next(f for f in os.listdir(staged) if f.startswith("part-"))
    os.makedirs(landing, exist_ok=True)
    os.rename(os.path.join(staged, part), os.path.join(landing, f"{name}.parquet"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _bars(df):
    return _rows(df.select("exchange_name", "symbol", "timestamp", "taker_buy_volume", "taker_sell_volume"))


def test_stream_checkpoints_on_local_files_are_renamed_and_the_setting_is_put_back(spark, tmp_path):
    with session.stream_checkpoints(spark, str(tmp_path)):
        assert spark.conf.get(session.CHECKPOINT_FILES_KEY) == session.RENAMED_FILES
    assert spark.conf.get(session.CHECKPOINT_FILES_KEY, None) is None

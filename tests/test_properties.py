"""Laws the jobs must keep: replay and partitioning invariance, contiguity, idempotent views."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from takerflow.operators import bars, feed, store
from takerflow.sources import tables
from takerflow.functions.times import MICROS_PER_MINUTE, ntz_micros


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replays_and_partitioning_do_not_change_bars(spark, data_root):
    landed = tables.trade_feed(spark, os.path.join(data_root, "odd"))
    base = bars.taker_volume_bars(feed.dedup_feed_trades(landed).drop("copies"))
    replayed = landed.unionByName(landed.sample(fraction=0.3, seed=7)).repartition(13, "msg_id")
    again = bars.taker_volume_bars(feed.dedup_feed_trades(replayed).drop("copies"))
    assert _rows(base) == _rows(again)


def test_bars_are_contiguous_per_pair(spark, data_root):
    landed = tables.trade_feed(spark, os.path.join(data_root, "sf0.001"))
    out = bars.taker_volume_bars(feed.dedup_feed_trades(landed).drop("copies"))
    spans = out.groupBy("exchange_name", "symbol").agg(
        F.count(F.lit(1)).alias("n"),
        ((ntz_micros(F.max("timestamp")) - ntz_micros(F.min("timestamp"))) / MICROS_PER_MINUTE + 1).alias("width"),
    )
    assert spans.where(F.col("n") != F.col("width")).count() == 0


def test_sparse_sums_cover_every_trade(spark, data_root):
    landed = tables.trade_feed(spark, os.path.join(data_root, "odd"))
    distinct = feed.dedup_feed_trades(landed)
    total = distinct.agg(F.sum("qty")).first()[0]
    sums = bars.minute_side_volume(distinct).agg(
        F.sum(F.coalesce("taker_buy_volume", F.lit(0.0)) + F.coalesce("taker_sell_volume", F.lit(0.0)))
    ).first()[0]
    assert abs(float(total) - sums) <= 1e-6 * float(total)


def test_rejects_and_valid_messages_partition_the_input(spark, data_root):
    landed = tables.trade_feed(spark, os.path.join(data_root, "odd"))
    valid = feed.normalize_feed_trades(landed).select("msg_id")
    rejected = feed.rejected_feed_trades(landed).select("msg_id")
    assert valid.join(rejected, "msg_id").count() == 0
    assert valid.count() + rejected.count() == landed.select("msg_id").distinct().count()


def test_latest_view_is_idempotent(spark, data_root):
    stored = tables.bar_loads(spark, os.path.join(data_root, "odd"))
    once = store.latest_bars(stored)
    assert _rows(once) == _rows(store.latest_bars(once))
    assert once.count() == stored.select("exchange_name", "symbol", "timestamp").distinct().count()


def test_long_gaps_fill_minute_by_minute(spark):
    """A side idle for 59 days still yields one zero row per minute, and bars cover the overlap."""
    from builders import feed_rows, utc

    def msg(msg_id, when, maker):
        # Made-up Binance messages on one pair, far apart in time.
        return {"msg_id": msg_id, "exchange_name": "binance", "symbol": "BTCUSDT", "trade_id": str(msg_id),
                "trade_time": str(int(when.timestamp() * 1000)), "is_buyer_maker": maker, "qty": "1",
                "price": "1", "received_at": when}

    landed = feed_rows(spark, [
        msg(1, utc(2021, 1, 1), False), msg(2, utc(2021, 3, 1), False),
        msg(3, utc(2021, 1, 1), True), msg(4, utc(2021, 3, 1), True),
    ])
    distinct = feed.dedup_feed_trades(landed).drop("copies")
    minutes = 59 * 1440 + 1
    filled = bars.zero_filled_side_volume(distinct)
    assert filled.count() == 2 * minutes
    assert filled.where(F.col("volume") > 0).count() == 4
    out = bars.taker_volume_bars(distinct)
    assert out.count() == minutes
    assert bars.taker_volume_bars_positional(distinct).count() == minutes

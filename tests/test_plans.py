"""Physical plans: filters reach the scan, no Python in the data path, bounded top-k."""

from __future__ import annotations

import os

from takerflow.operators import bars, feed, serving, store
from takerflow.plans import polls
from takerflow.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_core_jobs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    landed = tables.trade_feed(spark, folder)
    distinct = feed.dedup_feed_trades(landed).drop("copies")
    for df in (
        bars.taker_volume_bars(distinct),
        bars.taker_volume_bars_positional(distinct),
        feed.rejected_feed_trades(landed),
        serving.serve_bar_requests(tables.bar_requests(spark, folder), tables.bar_loads(spark, folder)),
    ):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_range_filter_reaches_the_parquet_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    df = store.bars_in_range(tables.bar_loads(spark, folder), "2026-11-02 10:00:00", "2026-11-02 11:00:00")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text


def test_bars_of_polling_runs_shuffle_only_what_they_need(spark, data_root):
    text = plan(polls.taker_volume_bars_per_poll_run(spark, os.path.join(data_root, "sf0.001")))
    assert "time_kst" in text and "quote_qty" not in text

"""A request meets few bars, however many bars and versions its range holds."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import bar_rows, request_rows, utc
from takerflow.operators import serving
from takerflow.plans import serving as plans

REQUESTS, VERSIONS, MINUTES = 20, 40, 60
QUERIES = ("latest_bars_all_exchanges", "export_bar_requests_json", "request_outcomes", "serve_bar_requests", "latest_bars_one_exchange", "latest_bars_all_exchanges_as_coded", "latest_version_bars_in_range",)


def most_joined_rows(df) -> int:
    """The most rows that one join of a finished, non-adaptive plan has put out."""
    most, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if "Join" in node.nodeName():
            most = max(most, node.metrics().apply("numOutputRows").value())
    return most


@pytest.mark.parametrize("query", QUERIES)
def test_requests_meet_few_bars(spark, query):
    start = dt.datetime(2026, 11, 2, 9)
    bars = bar_rows(spark, [
        {"exchange_name": "bybit", "symbol": "BTCUSD", "timestamp": start + dt.timedelta(minutes=m),
         "taker_buy_volume": float(v), "taker_sell_volume": 1.0,
         "created_at": utc(2026, 11, 3) + dt.timedelta(seconds=v)}
        for m in range(MINUTES) for v in range(VERSIONS)
    ])
    upper = int(utc(2026, 11, 2, 0, 59).timestamp())
    requests = request_rows(spark, [
        {"request_id": i, "requested_at": utc(2026, 11, 3), "exchange": ("bybit", "all_exchange")[i % 2],
         "from_ts": upper - 3000, "to_ts": upper, "row_limit": 10}
        for i in range(REQUESTS)
    ])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        answers = getattr(serving, query)(requests, bars)
        rows = answers.collect()
        joined = most_joined_rows(answers)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert rows
    # All bars of the range would be 2,000 for each request; other joins read each minute's bars once.
    assert joined <= max(REQUESTS * 2 * serving.MAX_LIMIT, MINUTES * VERSIONS)


def test_requests_are_answered_once_for_the_json_lines_and_the_result(spark, tmp_path):
    stamp = utc(2026, 11, 3)
    bar_rows(spark, [
        {"exchange_name": "bybit", "symbol": "BTCUSD", "timestamp": dt.datetime(2026, 11, 2, 9),
         "taker_buy_volume": 1.0, "taker_sell_volume": 2.0, "created_at": stamp}
    ]).write.parquet(f"{tmp_path}/bar_loads.parquet")
    at = int(utc(2026, 11, 2).timestamp())
    request_rows(spark, [
        {"request_id": 7, "requested_at": stamp, "exchange": "bybit", "from_ts": at, "to_ts": at, "row_limit": 10}
    ]).write.parquet(f"{tmp_path}/bar_requests.parquet")
    payloads = plans.export_bar_requests_json(spark, str(tmp_path), f"{tmp_path}/lines")
    assert "Join" not in payloads._jdf.queryExecution().toString()
    row, line = payloads.first(), spark.read.text(f"{tmp_path}/lines").first()
    assert line.value == f'{{"request_id":7,"payload":{row.payload}}}'

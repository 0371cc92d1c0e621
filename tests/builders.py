"""Small input tables built inside tests, with the landed tables' declared schemas.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from takerflow import schemas

UTC = dt.timezone.utc


def utc(*parts) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=UTC)


def feed_rows(spark, rows):
    """``rows``: dicts with any trade_feed columns; the rest are null."""
    names = schemas.TRADE_FEED.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.TRADE_FEED)


def poll_rows(spark, rows):
    names = schemas.TRADE_POLLS.fieldNames()
    out = []
    for r in rows:
        r = dict(r)
        if "body_json" in r:
            r["body"] = json.dumps(r.pop("body_json"))
        out.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(out, schemas.TRADE_POLLS)


def bar_rows(spark, rows):
    names = schemas.BAR_LOADS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.BAR_LOADS)


def request_rows(spark, rows):
    names = schemas.BAR_REQUESTS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.BAR_REQUESTS)

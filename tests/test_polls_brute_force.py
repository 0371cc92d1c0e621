"""Poll parsing, validation, dedup and progress against a plain-Python reading of the same bodies.

A plain-Python reading parses each body with the standard JSON parser, keeping the raw text of numbers,
and applies the rules one element at a time. It runs over the odd tables (dirty payloads).
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from takerflow.operators import polls as poll_ops
from takerflow.sources import tables
from takerflow.sources.polls import payload_classes, union_poll_trades, classify_poll_payloads

PLAIN = re.compile(r"[0-9]+(\.[0-9]+)?")
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?Z")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class Num(str):
    """A JSON number kept as its source text."""


def loads(text):
    return json.loads(text, parse_float=Num, parse_int=Num)


def text_of(v):
    if isinstance(v, str):
        return str(v)
    return None


def amount(v):
    t = text_of(v)
    if t is None or not PLAIN.fullmatch(t):
        return None
    d = Decimal(t).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
    return d if d.adjusted() < 20 else None


def iso_time(v):
    t = v if isinstance(v, str) and not isinstance(v, Num) else None
    if t is None or not ISO.fullmatch(t):
        return None
    y, mo, d, h, mi, s, frac = ISO.fullmatch(t).groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    micros = int((frac or ".")[1:].ljust(6, "0")) if frac else 0
    return base + dt.timedelta(microseconds=micros)


def epoch_ms(v):
    if isinstance(v, Num) and re.fullmatch(r"-?[0-9]+", v):
        return EPOCH + dt.timedelta(milliseconds=int(v))
    if isinstance(v, str) and not isinstance(v, Num) and re.fullmatch(r"[0-9]{1,16}", v):
        return EPOCH + dt.timedelta(milliseconds=int(v))
    return None


def classify(venue, body):
    if body is None:
        return "missing", None
    try:
        value = loads(body.strip(" \t\r\n"))
    except ValueError:
        return "malformed", None
    arr = value.get("result") if venue == "bybit" and isinstance(value, dict) else (value if venue != "bybit" else None)
    if not isinstance(arr, list):
        return "error", None
    return ("trades" if arr else "empty"), arr


def expected_elements(rows):
    out = []
    for poll in rows:
        cls, arr = classify(poll["exchange_name"], poll["body"])
        if cls != "trades":
            continue
        for pos, e in enumerate(arr):
            e = e if isinstance(e, dict) else {}
            venue = poll["exchange_name"]
            if venue == "binance":
                bm = e.get("isBuyerMaker")
                bm = bm if isinstance(bm, bool) else None
                side = {False: "Buy", True: "Sell"}.get(bm)
                t = epoch_ms(e.get("time"))
                qty, trade_id = amount(e.get("qty")), e.get("id")
                trade_id = str(trade_id) if trade_id is not None and re.fullmatch(r"[0-9]+", str(trade_id)) else None
                symbol = poll["symbol"]
            else:
                raw_side = e.get("side")
                side = raw_side if raw_side in ("Buy", "Sell") and not isinstance(raw_side, Num) else None
                t = iso_time(e.get("timestamp" if venue == "bitmex" else "time"))
                qty = amount(e.get("size" if venue == "bitmex" else "qty"))
                trade_id = None if venue == "bitmex" else (str(e["id"]) if e.get("id") is not None else None)
                symbol = e.get("symbol")
            out.append({
                "poll_id": poll["poll_id"], "position": pos, "exchange_name": venue, "symbol": symbol,
                "trade_id": trade_id, "event_time": t, "side": side, "qty": qty,
                "price": amount(e.get("price")), "polled_at": poll["polled_at"],
            })
    return out


@pytest.fixture(scope="module")
def landed(data_root):
    table = pq.read_table(os.path.join(data_root, "odd", "trade_polls.parquet")).to_pylist()
    return table


def test_payload_classes(spark, data_root, landed):
    got = {r.poll_id: r.payload_class for r in payload_classes(tables.trade_polls(spark, os.path.join(data_root, "odd"))).collect()}
    want = {p["poll_id"]: classify(p["exchange_name"], p["body"])[0] for p in landed}
    assert got == want


def test_elements_and_validation(spark, data_root, landed):
    folder = os.path.join(data_root, "odd")
    rows = union_poll_trades(classify_poll_payloads(tables.trade_polls(spark, folder))).collect()
    got = {(r.poll_id, r.position): (r.trade_id, r.qty, r.price, r.event_time) for r in rows}
    expected = expected_elements(landed)
    want = {(e["poll_id"], e["position"]): (e["trade_id"], e["qty"], e["price"],
                                           e["event_time"].replace(tzinfo=None) if e["event_time"] else None)
            for e in expected}
    assert got == want
    valid = {(r.poll_id, r.position) for r in poll_ops.normalize_poll_trades(tables.trade_polls(spark, folder)).collect()}
    want_valid = {(e["poll_id"], e["position"]) for e in expected if e["event_time"] and e["side"] and e["qty"] is not None}
    assert valid == want_valid


def test_dedup_and_progress(spark, data_root, landed):
    folder = os.path.join(data_root, "odd")
    expected = [e for e in expected_elements(landed) if e["event_time"] and e["side"] and e["qty"] is not None]
    first = {}
    for e in sorted(expected, key=lambda e: (e["polled_at"], e["poll_id"], e["position"])):
        if e["trade_id"] is not None:
            key = (e["exchange_name"], e["symbol"], e["trade_id"])
        else:
            key = (e["exchange_name"], e["symbol"], None, e["event_time"], e["side"], e["qty"], e["price"])
        first.setdefault(key, e["poll_id"])
    got = poll_ops.dedup_poll_trades(tables.trade_polls(spark, folder)).count()
    assert got == len(first)
    new = defaultdict(int)
    for poll_id in first.values():
        new[poll_id] += 1
    runs = defaultdict(list)
    for p in landed:
        runs[(p["exchange_name"], p["symbol"])].append(p)
    want = {}
    for run in runs.values():
        total = 0
        for p in sorted(run, key=lambda p: (p["polled_at"], p["poll_id"])):
            total += new[p["poll_id"]]
            want[p["poll_id"]] = (new[p["poll_id"]], total)
    progress = poll_ops.poll_progress(tables.trade_polls(spark, folder)).collect()
    assert {r.poll_id: (r.new_trades, r.distinct_trades) for r in progress} == want
    approx = poll_ops.approx_poll_progress(tables.trade_polls(spark, folder)).collect()
    for r in approx:
        exact = want[r.poll_id][1]
        assert abs(r.approx_distinct_trades - exact) <= 0.05 * exact

"""Poll bodies that are not quite JSON, and JSON numbers in unusual forms. All made up."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from takerflow.schemas import TRADE_POLLS
from takerflow.sources.polls import payload_classes, is_one_value
from takerflow.operators.polls import normalize_poll_trades


@pytest.mark.parametrize(
    ("text", "whole"),
    [
        ("[]", True),
        ('{"a":[1,{"b":null}]}', True),
        ("12", True),
        ('"text"', True),
        ("502 Bad Gateway", False),
        ("[] oops]", False),
        ("[{}] [{}]", False),
        ("1, 2", False),
        ("1] [2", False),
        ('{"a":1} {"b":2}', False),
        ("[1", False),
        ("<html>", False),
        ("", False),
    ],
)
def test_only_one_complete_value_counts(spark, text, whole):
    assert spark.range(1).select(is_one_value(F.lit(text))).first()[0] is whole


def test_gateway_texts_are_malformed(spark):
    bodies = ["502 Bad Gateway", "[] oops]", '[{"id":1}] [{"id":2}]']
    rows = [(i, "binance", "BTCUSDT", None, 200, body) for i, body in enumerate(bodies)]
    classes = payload_classes(spark.createDataFrame(rows, TRADE_POLLS.simpleString()))
    assert {r["payload_class"] for r in classes.collect()} == {"malformed"}


def test_numbers_with_exponents_are_exact(spark):
    body = (
        '{"result":[{"id":"a","symbol":"S","price":1e5,"qty":5e-05,"side":"Buy",'
        '"time":"2030-01-01T00:00:00Z"}]}'
    )
    polls = spark.createDataFrame([(1, "bybit", "S", None, 200, body)], TRADE_POLLS.simpleString())
    row = normalize_poll_trades(polls).first()
    assert (row["qty"], row["price"]) == (Decimal("0.00005"), Decimal(100000))

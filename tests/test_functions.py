"""Value parsers against plain-Python readings, on many generated (made-up) texts at once."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from takerflow.functions.amounts import parse_amount
from takerflow.functions.times import (
    MAX_EPOCH_MILLIS,
    kst_second,
    parse_epoch_millis,
    parse_iso_utc,
    utc_second,
)

AMOUNT_TEXT = st.one_of(
    st.from_regex(r"[0-9]{1,12}(\.[0-9]{1,12})?0{0,45}", fullmatch=True),
    st.text(alphabet="0123456789.-+eE ,", max_size=12),
    st.sampled_from(["NaN", "", "1,000", "abc", "--", " 1", "1 ", ".5", "5.", "1e5", "00012.50"]),
)
ISO_TEXT = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s, frac: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{frac}Z",
        st.integers(1970, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24),
        st.integers(0, 60), st.integers(0, 60),
        st.sampled_from(["", ".1", ".12", ".123", ".123456", ".1234567", "."]),
    ),
    st.text(alphabet="0123456789-T:.Z ", max_size=30),
)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
SETTINGS = settings(
    max_examples=5, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.generate]
)


def expected_amount(text):
    if text is None or not re.fullmatch(r"[0-9]+(\.[0-9]+)?", text):
        return None
    with localcontext() as ctx:
        ctx.prec = 200
        value = Decimal(text).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
    # decimal(28,8) holds at most 20 integer digits; longer values do not fit and read as null.
    return value if value.adjusted() < 20 else None


def expected_iso(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?Z", text or "")
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    return base + dt.timedelta(microseconds=int(frac[1:].ljust(6, "0")) if frac else 0)


@SETTINGS
@given(st.lists(AMOUNT_TEXT, min_size=50, max_size=200))
def test_amounts_are_exact_plain_decimals(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_amount(F.col("t")).alias("v")).collect()]
    assert got == [expected_amount(t) for t in texts]


@SETTINGS
@given(st.lists(ISO_TEXT, min_size=50, max_size=200))
def test_iso_times_parse_only_real_calendar_times(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        F.unix_micros(parse_iso_utc(F.col("t"))).alias("us"),
        utc_second(parse_iso_utc(F.col("t"))).alias("utc"),
        kst_second(parse_iso_utc(F.col("t"))).alias("kst"),
    ).collect()
    for text, row in zip(texts, rows):
        want = expected_iso(text)
        if want is None:
            assert row.us is None, text
            continue
        assert row.us == (want - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1), text
        assert row.utc == want.replace(microsecond=0)
        assert row.kst == want.replace(microsecond=0) + dt.timedelta(hours=9)


@SETTINGS
@given(st.lists(st.one_of(st.integers(0, 10**15 - 1).map(str), st.text(alphabet="0123456789.e- ", max_size=16)), min_size=50, max_size=200))
def test_epoch_millis_take_digits_only(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.us for r in df.select(F.unix_micros(parse_epoch_millis(F.col("t"))).alias("us")).collect()]
    want = [int(t) * 1000 if re.fullmatch(r"[0-9]+", t) and int(t) <= MAX_EPOCH_MILLIS else None for t in texts]
    assert got == want

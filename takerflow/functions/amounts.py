"""Exact decimal amounts from text.

A plain decimal is one or more ASCII digits, optionally a dot and more digits: no sign,
exponent, separator or white space. It is read exactly and rounded half up to 8 places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from takerflow.schemas import AMOUNT

PLAIN_DECIMAL_REGEX = r"^[0-9]+(\.[0-9]+)?$"


def parse_amount(text: Column) -> Column:
    """``decimal(28,8)`` from plain decimal text; null for other text, null, or overflow."""
    return F.when(text.rlike(PLAIN_DECIMAL_REGEX), text.try_cast(AMOUNT))

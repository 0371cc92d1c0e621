"""Trade identity shared by the trade stream and the polls.

A trade is identified by its venue id; a venue that sends none (BitMEX) is identified by the
exact instant, side, size and price, with nulls equal to nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trade_key_text() -> Column:
    """The trade key of a canonical trade row as one JSON text, for sketches and hashing."""
    no_id = F.col("trade_id").isNull()
    return F.to_json(
        F.struct(
            F.col("exchange_name").alias("e"),
            F.col("symbol").alias("s"),
            F.col("trade_id").alias("i"),
            F.when(no_id, F.unix_micros(F.col("event_time"))).alias("t"),
            F.when(no_id, F.col("side")).alias("d"),
            F.when(no_id, F.col("qty").cast("string")).alias("q"),
            F.when(no_id, F.col("price").cast("string")).alias("p"),
        )
    )

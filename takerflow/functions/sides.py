"""Taker side: which party was the aggressor of a trade.

Binance reports ``isBuyerMaker``: a maker buyer means the taker sold. BitMEX and Bybit report the
taker side directly as ``Buy`` or ``Sell``; matching is exact, so ``buy`` or ``' Buy'`` give no side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUY = "Buy"
SELL = "Sell"
SIDE_VENUES = ("bitmex", "bybit")


def taker_side(exchange_name: Column, side: Column, is_buyer_maker: Column) -> Column:
    """``Buy``, ``Sell`` or null under each venue's rule."""
    binance = F.when(is_buyer_maker == F.lit(False), F.lit(BUY)).when(
        is_buyer_maker == F.lit(True), F.lit(SELL)
    )
    direct = F.when(side.isin(BUY, SELL), side)
    return F.when(exchange_name == "binance", binance).when(
        exchange_name.isin(*SIDE_VENUES), direct
    )

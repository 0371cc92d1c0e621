"""Streaming jobs over REST poll responses: quarantine, cross-poll dedup, minute sums.

Responses arrive as rows of landed tables, or as they came: one file per response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.operators.polls import NORMALIZED_COLUMNS, normalize_poll_trades, rejected_poll_records
from takerflow.schemas import TRADE_POLLS
from takerflow.streaming.trades import TradeStreamState, run_stream

POLL_TRADE_COLUMNS = ("polled_at", *NORMALIZED_COLUMNS)


def read_poll_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(TRADE_POLLS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _from_path(name: str) -> Column:
    """What a file's path says after ``name=``; Spark encodes the path once more when it reports it."""
    path = F.url_decode(F.col("_metadata.file_path"))
    return F.url_decode(F.regexp_extract(path, f"/{name}=([^/]*)", 1))


def read_response_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Whole response files as rows of the polls table, each file once, oldest first.

    The path names the poll, percent-encoded, with its time in microseconds since 1970:
    ``exchange_name=bybit/symbol=BTCUSD/polled_at=1617893890100000/poll_id=17.json``. Any folders may
    stand before it. The HTTP status is unknown (null).
    """
    files = (
        spark.readStream.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .text(landing_dir)
    )
    return files.select(
        F.regexp_extract(_from_path("poll_id"), "^(-?[0-9]+)", 1).cast("bigint").alias("poll_id"),
        _from_path("exchange_name").alias("exchange_name"),
        _from_path("symbol").alias("symbol"),
        F.timestamp_micros(_from_path("polled_at").cast("bigint")).alias("polled_at"),
        F.lit(None).cast("int").alias("http_status"),
        F.col("value").alias("body"),
    )


def poll_batch_handler(state: TradeStreamState):
    def handle(batch: DataFrame, epoch: int) -> None:
        # Bodies are small when compressed but slow to parse. A fixed number of partitions keeps Spark from
        # merging them into a few tasks.
        parts = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        polls = batch.repartition(parts, "poll_id").dropDuplicates(["poll_id"])
        rejects = rejected_poll_records(polls)
        trades = normalize_poll_trades(polls, ("polled_at",))
        state.process(
            epoch,
            rejects,
            trades,
            order=("polled_at", "poll_id", "position"),
            arrival="polled_at",
            trade_columns=POLL_TRADE_COLUMNS,
        )

    return handle


def response_batch_handler(state: TradeStreamState):
    """As ``poll_batch_handler``, but each response file is opened once: the batch is stored as a table first."""
    merge = poll_batch_handler(state)

    def handle(batch: DataFrame, epoch: int) -> None:
        spark, path = batch.sparkSession, f"{state.root}/responses/epoch={epoch}"
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        batch.repartition(parts, "poll_id").write.mode("overwrite").parquet(path)
        merge(spark.read.schema(batch.schema).parquet(path), epoch)

    return handle


def stream_poll_trades(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start (or resume) the poll stream; returns the query and its state tables."""
    state = TradeStreamState(spark, state_dir)
    source = read_poll_stream(spark, landing_dir, files_per_batch)
    query = run_stream(source, state, poll_batch_handler(state), available_now)
    return query, state


def stream_response_files(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    files_per_batch: int = 1000,
    available_now: bool = True,
):
    """Start (or resume) picking up response files; returns the query and its state tables.

    Unusable responses and invalid elements go to quarantine; each distinct trade is kept once.
    """
    state = TradeStreamState(spark, state_dir)
    source = read_response_stream(spark, landing_dir, files_per_batch)
    query = run_stream(source, state, response_batch_handler(state), available_now)
    return query, state

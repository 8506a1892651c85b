"""The live market view: prices per hour and location, kept current while messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelake import schemas
from estatelake.config import SPEED_DEFAULTS
from estatelake.operators.cleaning import speed_clean
from estatelake.operators.dedup import latest_per_key
from estatelake.streaming.speed import read_speed_table, speed_batch_writer


def market_by_hour(messages: DataFrame) -> DataFrame:
    """Message count and prices per UTC hour of the message and normalised location.

    Every message counts, also a repeated or an unreadable one; prices cover the messages that state one.
    """
    named = speed_clean(messages, {"location": SPEED_DEFAULTS["location"]}, keep=("timestamp",))
    return named.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "location").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def run_live_market(messages: DataFrame, target: str, checkpoint: str, trigger: str = "5 seconds",
                    available_now: bool = False) -> StreamingQuery:
    """Start the view over a message stream; each micro-batch publishes the rows that it changed.

    A late message corrects the row of its own hour, however late it comes, so there is no watermark.  The state
    is one row per hour and location.  A restarted stream resumes from ``checkpoint``, and a replayed batch is
    not published twice.
    """
    writer = (market_by_hour(messages).writeStream.outputMode("update")
              .foreachBatch(speed_batch_writer(target, checkpoint=checkpoint)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_live_market(spark: SparkSession, target: str) -> DataFrame:
    """The current row of every hour and location.

    A row is only published again when messages were added to it, so the one with most messages is current.
    """
    return latest_per_key(read_speed_table(spark, target, schemas.LIVE_MARKET), ("hour", "location"), ("messages",))

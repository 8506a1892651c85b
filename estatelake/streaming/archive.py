"""Archive every message of the topic into the time-partitioned bronze table, as a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelake import schemas
from estatelake.functions.json_fields import allow_repeated_names, json_payload_text
from estatelake.functions.times import iso_utc_text, time_partitions
from estatelake.sources.lake import path_exists


def wrap_envelope(messages: DataFrame, now: Column | None = None) -> DataFrame:
    """Wrap each message in a bronze envelope.

    ``ingest_time_utc`` is ISO text of ``now`` (the micro-batch time by default), the log position
    is copied, ``kafka_timestamp_ms`` is the message time in epoch milliseconds, ``payload_json``
    the value as JSON text, and ``dt``/``hour`` the UTC date and hour of the write.
    """
    allow_repeated_names(messages.sparkSession)
    now = F.current_timestamp() if now is None else now
    dt, hour = time_partitions(now)
    return messages.select(
        iso_utc_text(now).alias("ingest_time_utc"), "topic", "partition", "offset",
        F.floor(F.unix_micros(F.col("timestamp")) / 1000).cast("bigint").alias("kafka_timestamp_ms"),
        json_payload_text("value").alias("payload_json"), dt, hour,
    )


def archive_bronze(messages: DataFrame, path: str, checkpoint: str, flush_seconds: int = 180,
                   max_records_per_file: int = 200, available_now: bool = False,
                   query_name: str | None = None) -> StreamingQuery:
    """Start the archiver: envelopes go to Parquet files partitioned by dt, hour, topic and partition.

    A micro-batch is written at least every ``flush_seconds`` and no file holds more than
    ``max_records_per_file`` rows.  The checkpoint records the source offsets and the sink's log of
    committed files, so a restarted archiver continues where it stopped and every message lands
    exactly once.  A new checkpoint needs a new ``path``: the sink would take its first batches for those
    already written there and drop them, so this is refused.  ``available_now`` processes what is there and stops.
    """
    spark = messages.sparkSession
    if path_exists(spark, f"{path.rstrip('/')}/_spark_metadata") and not path_exists(spark, f"{checkpoint.rstrip('/')}/metadata"):
        raise ValueError(f"{path} was written under another checkpoint; continue with that one or archive to a new path")
    envelopes = wrap_envelope(messages)
    writer = (envelopes.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", str(max_records_per_file))
              .partitionBy(*schemas.BRONZE_PARTITIONS))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{flush_seconds} seconds")
    return writer.start()

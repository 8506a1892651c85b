"""The listing topic as a streaming source: Kafka, or files holding Kafka's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake import schemas
from estatelake.config import LISTINGS_TOPIC


def read_message_stream(spark: SparkSession, source: str = "kafka", *, bootstrap_servers: str | None = None,
                        topics: tuple[str, ...] = (LISTINGS_TOPIC,), starting_offsets: str = "earliest",
                        path: str | None = None, max_files_per_trigger: int | None = None,
                        max_offsets_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Subscribe to the listing topic.

    ``source="kafka"`` reads the broker (the Kafka connector must be on the classpath) from
    ``starting_offsets``; ``source="files"`` streams Parquet files at ``path`` that hold the same
    columns, starting from the files already there.  Both give :data:`schemas.MESSAGE` columns.
    """
    if source == "kafka":
        if not bootstrap_servers:
            raise ValueError("bootstrap_servers is required for the kafka source")
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", ",".join(topics))
                  .option("startingOffsets", starting_offsets)
                  .option("failOnDataLoss", "true"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.options(**(options or {})).load()
    if source == "files":
        if not path:
            raise ValueError("path is required for the files source")
        reader = spark.readStream.schema(schemas.MESSAGE).options(**(options or {}))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if _is_file(spark, path):
            # A file stream lists a folder or a glob; a one-file glob under its folder reads one file.
            folder, name = path.rstrip("/").rsplit("/", 1)
            reader = reader.option("basePath", folder)
            path = f"{folder}/{name[:-1]}[{name[-1]}]"
        return reader.parquet(path)
    raise ValueError(f"unknown message source {source!r}")


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read stored messages as a batch DataFrame with the message schema."""
    return spark.read.schema(schemas.MESSAGE).parquet(path)

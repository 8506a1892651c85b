"""JSON export files that feed the topic: one JSON array of listing records per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.config import LISTINGS_TOPIC
from estatelake.functions.json_fields import allow_repeated_names, is_json_value, lenient_double, lenient_int


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read export files whole: one row per file with ``dump_id``, ``file_name`` and ``body``."""
    files = spark.read.option("wholetext", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))
    return files.select(F.xxhash64("file_name").alias("dump_id"), "file_name", "body")


def _problem() -> Column:
    """Why a body is not one JSON array; NULL when it is."""
    return (F.when(~is_json_value("body"), "invalid JSON")
            .when(F.json_array_length("body").isNull(), "not an array"))


def rejected_dumps(dumps: DataFrame) -> DataFrame:
    """Dumps that are not one JSON array, with the ``reason``: 'invalid JSON' or 'not an array'."""
    allow_repeated_names(dumps.sparkSession)
    return dumps.select("dump_id", "file_name", _problem().alias("reason")).where("reason IS NOT NULL")


def dump_records(dumps: DataFrame) -> DataFrame:
    """One row per array element: ``dump_id``, ``position`` from 0, and the element as VARIANT."""
    allow_repeated_names(dumps.sparkSession)
    # VARIANT elements keep their exact JSON value, objects or not.  A NULL array gives no rows.
    records = F.when(_problem().isNull(), F.from_json("body", "array<variant>"))
    return (dumps.select("dump_id", F.posexplode(records).alias("position", "record"))
            .withColumn("position", F.col("position").cast("int")))


def _text_field(record: str, name: str):
    return F.try_variant_get(F.col(record), f"$.{name}", "string")


def _string_field(record: str, name: str):
    value = F.try_variant_get(F.col(record), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def load_listing_dumps(dumps: DataFrame) -> DataFrame:
    """Typed listing rows from export files, one per record, without cleaning.

    Integer fields take a JSON number or numeric string truncated toward zero, bathrooms a number
    or numeric string, labels only a JSON string.  Anything else is NULL, and an element that is not
    an object gives a row of NULLs.
    """
    recs = dump_records(dumps)
    ints = {n: lenient_int(_text_field("record", n)) for n in ("id", "price", "sqft", "bedrooms", "year_built")}
    return recs.select(
        "dump_id", "position",
        ints["id"].alias("id"), ints["price"].alias("price"), ints["sqft"].alias("sqft"),
        ints["bedrooms"].alias("bedrooms"), lenient_double(_text_field("record", "bathrooms")).alias("bathrooms"),
        _string_field("record", "location").alias("location"), ints["year_built"].alias("year_built"),
        _string_field("record", "condition").alias("condition"),
    )


def dump_messages(dumps: DataFrame, topic: str = LISTINGS_TOPIC, max_records: int = 0) -> DataFrame:
    """Keyed messages for every dump record: ``dump_id, position, key, value, topic``.

    The key is the record's ``id`` as text when it is a JSON number or string, else the position.
    The value is the record's JSON text with all its fields.  ``max_records`` > 0 keeps only the
    first records in dump and position order.
    """
    recs = dump_records(dumps)
    id_value = F.try_variant_get(F.col("record"), "$.id", "variant")
    id_type = F.schema_of_variant(id_value)
    id_is_key = (id_type == "STRING") | (id_type == "BIGINT") | id_type.startswith("DECIMAL") | (id_type == "DOUBLE")
    key = F.when(id_is_key, F.variant_get(id_value, "$", "string")).otherwise(F.col("position").cast("string"))
    out = recs.select("dump_id", "position", key.alias("key"), F.to_json("record").alias("value"),
                      F.lit(topic).alias("topic"))
    if max_records and max_records > 0:
        out = out.orderBy("dump_id", "position").limit(max_records)
    return out


def publish_records(messages: DataFrame, bootstrap_servers: str, topic: str | None = None,
                    options: dict | None = None) -> None:
    """Publish keyed messages to Kafka with every in-sync replica acknowledging each write."""
    out = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                          *(["topic"] if topic is None else []))
    writer = (out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("kafka.acks", "all").options(**(options or {})))
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()

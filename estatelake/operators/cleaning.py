"""Decoding and cleaning listing records, for the batch and the speed profiles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake import schemas
from estatelake.config import BATCH_DEFAULTS, BATCH_REQUIRED, INT_FIELDS, LISTING_FIELDS, SPEED_DEFAULTS
from estatelake.functions.json_fields import allow_repeated_names, is_json_value, lenient_double, lenient_int, raw_listing_fields
from estatelake.functions.labels import normalize_label

LABELS = ("location", "condition")
#: A quoted "NaN" or "Infinity" is text, not a number.
_NUMBERS = {"allowNonNumericNumbers": "false"}


def decode_messages(messages: DataFrame, schema: str = schemas.SPEED_LISTING, keep_position: bool = True) -> DataFrame:
    """Message bytes as typed listing columns.

    A field whose JSON type does not fit the schema (a quoted number, a fraction for an int) is
    NULL while the row's other fields keep their values; a value that is not a JSON object gives
    all NULLs.  Strings are kept exactly.  With ``keep_position`` the log position is kept.
    """
    position = ["topic", "partition", "offset"] if keep_position else []
    return _decoded(messages, schema, position)


def _decoded(messages: DataFrame, schema: str, keep: list[str]) -> DataFrame:
    """``keep`` and the fields of every message value, labels only from JSON strings."""
    allow_repeated_names(messages.sparkSession)
    text = F.col("value").cast("string")
    # Read as VARIANT, a text field keeps its JSON type; a plain STRING field would also take numbers.
    exact = schema.replace("STRING", "VARIANT")
    payload = F.from_json(F.when(is_json_value(text), text), exact, _NUMBERS)
    # Lifted by inline, the fields stay parsed once, whatever is selected or counted later.
    fields = messages.select(*keep, F.inline(F.array(payload)))
    texts = {c: F.when(F.schema_of_variant(c) == "STRING", F.try_variant_get(c, "$", "string"))
             for c, kind in fields.dtypes if kind == "variant"}
    return fields.withColumns(texts)


def rejected_listings(bronze: DataFrame) -> DataFrame:
    """Deliveries that :func:`clean_listings` drops, with what ``failed``.

    It is 'payload' for text that is not a JSON object, else the names of the required fields that are NULL.
    """
    flat = flatten_payload(bronze, ("ingest_time_utc", "topic", "partition", "offset", "payload_json"))
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in BATCH_REQUIRED])
    is_object = is_json_value("payload_json") & F.col("payload_json").rlike(r"^\s*\{")
    rejected = flat.withColumn("failed", missing).where("failed <> ''")
    return rejected.select("ingest_time_utc", "topic", "partition", "offset",
                           F.when(is_object, F.col("failed")).otherwise("payload").alias("failed"), "payload_json")


def flatten_payload(bronze: DataFrame, envelope: Iterable[str] = ("ingest_time_utc", "topic", "partition", "offset",
                                                                   "kafka_timestamp_ms")) -> DataFrame:
    """Lift listing fields out of bronze envelopes with lenient types; nothing is cleaned or dropped.

    The payload is the ``payload`` column (JSON text read back from NDJSON) or ``payload_json``.
    Integer fields take numbers or numeric strings truncated toward zero, NULL when out of the
    32-bit range or not numeric; bathrooms is a double; labels are kept as written.
    """
    if "payload" in bronze.columns:
        source = F.col("payload")
        if dict(bronze.dtypes)["payload"] != "string":
            source = F.to_json(source)
    elif "payload_json" in bronze.columns:
        source = F.col("payload_json")
    else:
        raise ValueError("bronze rows need a payload or payload_json column")
    # Lifted by inline, the fields stay parsed once: a later NULL filter cannot move below the parse.
    allow_repeated_names(bronze.sparkSession)
    names = [f"_raw_{name}" for name in LISTING_FIELDS]
    raw = bronze.select(*envelope, F.inline(F.array(raw_listing_fields(source))).alias(*names))
    fields = []
    for name in LISTING_FIELDS:
        text = F.col(f"_raw_{name}")
        if name in INT_FIELDS:
            fields.append(lenient_int(text).alias(name))
        elif name == "bathrooms":
            fields.append(lenient_double(text).alias(name))
        else:
            fields.append(text.alias(name))
    return raw.select(*envelope, *fields)


def normalize_labels(df: DataFrame, columns: Iterable[str] = LABELS) -> DataFrame:
    """Apply :func:`normalize_label` to the label columns."""
    return df.withColumns({c: normalize_label(c) for c in columns})


def drop_incomplete(df: DataFrame, required: Iterable[str] = BATCH_REQUIRED) -> DataFrame:
    """Drop rows with a NULL in any required column."""
    required = list(required)
    return df.dropna(subset=required) if required else df


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] = BATCH_DEFAULTS) -> DataFrame:
    """Replace NULLs with per-column constants, keeping each column's type."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(dict(df.dtypes)[c])) for c, v in defaults.items()})


def clean_listings(bronze: DataFrame, required: Iterable[str] = BATCH_REQUIRED,
                   defaults: Mapping[str, object] = BATCH_DEFAULTS) -> DataFrame:
    """The batch cleaning profile over bronze deliveries: type, normalise labels, drop, fill.

    Redeliveries stay separate rows; ``id`` may stay NULL.
    """
    flat = flatten_payload(bronze)
    cleaned = fill_defaults(drop_incomplete(normalize_labels(flat), required), defaults)
    return cleaned.select("ingest_time_utc", "topic", "partition", "offset", *LISTING_FIELDS)


def clean_messages(messages: DataFrame, keep: Iterable[str]) -> DataFrame:
    """The batch cleaning profile over messages that are not archived yet; ``keep`` names message columns to carry."""
    keep = list(keep)
    payloads = messages.select(*keep, F.col("value").cast("string").alias("payload_json"))
    return fill_defaults(drop_incomplete(normalize_labels(flatten_payload(payloads, keep))))


def speed_clean(messages: DataFrame, defaults: Mapping[str, object] = SPEED_DEFAULTS,
                keep: Iterable[str] = ()) -> DataFrame:
    """The speed layer's stateless cleaning: decode, fill its defaults, normalise labels.

    Nothing is dropped and repeats are kept.  It works the same on batch and streaming DataFrames.
    ``keep`` names message columns (such as ``timestamp``) to carry along.
    """
    keep = list(keep)
    decoded = _decoded(messages, schemas.SPEED_LISTING, keep)
    return normalize_labels(fill_defaults(decoded, defaults)).select(*LISTING_FIELDS, *keep)

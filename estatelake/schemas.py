"""Schemas of the lake's tables, as Spark DDL strings."""

from __future__ import annotations

# A message as Spark's Kafka source delivers it.
MESSAGE = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

# The bronze archive in Parquet: envelope plus the payload as JSON text, partitioned by flush time.
BRONZE = (
    "ingest_time_utc STRING, topic STRING, partition INT, offset BIGINT, "
    "kafka_timestamp_ms BIGINT, payload_json STRING, dt DATE, hour INT"
)

# The bronze archive as NDJSON lines; the nested payload is read back as JSON text.
BRONZE_JSON_LINE = (
    "ingest_time_utc STRING, topic STRING, partition INT, offset BIGINT, "
    "kafka_timestamp_ms BIGINT, payload STRING"
)
BRONZE_PARTITIONS = ("dt", "hour", "topic", "partition")

# The live market view: prices per hour and location.
LIVE_MARKET = (
    "hour TIMESTAMP, location STRING, messages BIGINT, avg_price DOUBLE, min_price DOUBLE, max_price DOUBLE"
)

# Every listing field as JSON text, before types are checked.
RAW_LISTING = (
    "id STRING, price STRING, sqft STRING, bedrooms STRING, bathrooms STRING, "
    "location STRING, year_built STRING, condition STRING"
)

# A listing as the speed layer decodes it: JSON types must fit, price is a double.
SPEED_LISTING = (
    "id INT, price DOUBLE, sqft INT, bedrooms INT, bathrooms DOUBLE, "
    "location STRING, year_built INT, condition STRING"
)

# A listing in the batch tables.
BATCH_LISTING = (
    "id INT, price INT, sqft INT, bedrooms INT, bathrooms DOUBLE, "
    "location STRING, year_built INT, condition STRING"
)

FACT = f"topic STRING, partition INT, offset BIGINT, created_at STRING, {BATCH_LISTING}"

SILVER = (
    f"topic STRING, partition INT, offset BIGINT, created_at STRING, {BATCH_LISTING}, "
    "price_per_sqft DOUBLE, house_age INT, total_rooms DOUBLE, condition_score INT"
)

SPEED = f"{SPEED_LISTING}, created_at TIMESTAMP"

METRICS = (
    "run_id STRING, rmse DOUBLE, r2 DOUBLE, model_path STRING, "
    "versioned_model_path STRING, as_of_utc TIMESTAMP"
)

PREDICTIONS = (
    "created_at STRING, id INT, actual_price DOUBLE, predicted_price DOUBLE, "
    "model_path STRING, run_id STRING, as_of_utc TIMESTAMP"
)

VALUATION_REQUEST = (
    "request_id BIGINT, requested_at TIMESTAMP, sqft INT, bedrooms INT, bathrooms DOUBLE, "
    "year_built INT, location STRING, condition STRING, price INT"
)

VALUATION_LOG = (
    "request_id BIGINT, requested_at TIMESTAMP, sqft INT, bedrooms INT, bathrooms DOUBLE, location STRING, "
    "predicted_price DOUBLE, lower_bound DOUBLE, upper_bound DOUBLE, price_per_sqft DOUBLE, model_used STRING, "
    "logged_at TIMESTAMP"
)

REJECTED_REQUEST = f"{VALUATION_REQUEST}, failed STRING, rejected_at TIMESTAMP"

# What the warehouse has received of the fact table: one row when a run's delivery begins, one when it is done.
RECEIPT = "run STRING, done BOOLEAN, at TIMESTAMP"

LISTING_DUMP = "dump_id BIGINT, file_name STRING, body STRING"


def columns(ddl: str) -> tuple[str, ...]:
    """Column names of a flat DDL string, in order."""
    return tuple(part.strip().split()[0] for part in ddl.split(","))

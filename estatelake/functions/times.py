"""Time functions: canonical created_at text, report timestamps and bronze path partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid ingest time after normalisation: whole seconds plus an optional 1-6 digit fraction.
_CANONICAL_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# A trailing zone designator: 'Z', or a sign, two digits, an optional colon and two digits.
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:?\d{2})$"
CREATED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def canonical_time(ingest_time: Column | str) -> Column:
    """Render archive ingest time as ``yyyy-MM-dd HH:mm:ss.ffffff`` text.

    Every 'T' becomes a space and one trailing zone designator is dropped, not applied, because the
    archiver writes UTC.  A valid time gets its fraction right-padded to six digits; any other text
    keeps its normalised form followed by ``.000000``.  NULL stays NULL.
    """
    text = F.regexp_replace(F.translate(_c(ingest_time), "T", " "), _ZONE_SUFFIX, "")
    whole_seconds = F.substring(text, 1, 19)
    valid = text.rlike(_CANONICAL_SHAPE) & F.try_to_timestamp(whole_seconds, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    fraction = F.rpad(F.regexp_extract(text, r"\.(\d{1,6})$", 1), 6, "0")
    return F.when(valid, F.concat(whole_seconds, F.lit("."), fraction)).otherwise(F.concat(text, F.lit(".000000")))


def parse_created_at(created_at: Column | str) -> Column:
    """Canonical created_at text as a timestamp in the session zone (UTC in the lake); NULL if it does not parse."""
    return F.try_to_timestamp(_c(created_at), F.lit(CREATED_AT_FORMAT))


def iso_utc_text(ts: Column | str) -> Column:
    """A timestamp as ISO-8601 UTC text with microseconds, ending in ``+00:00``."""
    return F.date_format(F.to_utc_timestamp(_c(ts), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def time_partitions(ts: Column | str) -> tuple[Column, Column]:
    """UTC date and hour of a timestamp, the ``dt`` and ``hour`` partitions of the bronze layout."""
    utc = F.to_utc_timestamp(_c(ts), F.current_timezone())
    return F.to_date(utc).alias("dt"), F.hour(utc).alias("hour")

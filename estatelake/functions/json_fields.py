"""Reading listing fields out of JSON text without trusting their types."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from estatelake import schemas


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def lenient_int(text: Column | str) -> Column:
    """A JSON number or numeric string as a 32-bit int, truncated toward zero.

    Text that is not a number, and numbers outside the signed 32-bit range, give NULL.  The value
    goes through a double so that ``'250000.7'`` truncates to 250000 instead of failing.
    """
    return lenient_double(text).try_cast("int")


def lenient_double(text: Column | str) -> Column:
    """A JSON number or numeric string as a double; anything else, ``NaN`` and ``12d`` too, is NULL."""
    return F.when(_c(text).rlike(_NUMBER), _c(text).try_cast("double"))


def raw_listing_fields(json_text: Column | str) -> Column:
    """Parse JSON text as a listing object whose fields are kept as JSON text.

    Text that is not one JSON object (a string literal, an array, a number, ``null``, truncated
    input, an object with text after it, single-quoted names) gives a struct whose fields are all NULL.
    """
    text = _c(json_text)
    return F.from_json(F.when(is_json_value(text), text), schemas.RAW_LISTING)


def is_json_value(text: Column | str) -> Column:
    """Whether all of a text is exactly one JSON value, with white space around it allowed.

    Spark's parsers ignore what follows the first value.  Text after it would have to close both an
    array and an object to pass here, which no text can.
    """
    text = _c(text)
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(in_array & in_object, F.lit(False))


def allow_repeated_names(spark: SparkSession) -> None:
    """Let parsed objects repeat a field name, as JSON does; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_payload_text(value: Column | str) -> Column:
    """Message bytes as archived payload text.

    Valid JSON of any kind is kept as it is.  Anything else is stored as a JSON string literal
    holding the raw text, so the archive always holds JSON.  NULL stays NULL.
    """
    text = _c(value).cast("string")
    # to_json escapes the text into a one-element JSON array; its inner element is the literal.
    array = F.to_json(F.array(text))
    literal = F.substr(array, F.lit(2), F.length(array) - 2)
    return F.when(text.isNull(), F.lit(None).cast("string")).when(is_json_value(text), text).otherwise(literal)

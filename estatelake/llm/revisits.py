"""Resolve "not modified" captures of a web crawl to the response they stand for.

A crawler that revisits an unchanged page stores only a 304 answer.  Each of them is joined as of its time
to the latest earlier full response for the same canonical URL.  Their validators must agree, and the
headers of the answer then update those stored.

The join is a scan in URL and time order.  Captures are dealt out in ranges of that order, so a URL with very
many of them spreads over many tasks.  Each range also takes over the last response of the ranges before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from estatelake.llm.common import staged

FULL_RESPONSE, NOT_MODIFIED = 200, 304
#: Headers about one connection or about the stored body; a 304 answer never changes them.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "te", "trailer",
    "transfer-encoding", "upgrade",
)
_URL = r"^\s*(?:[a-zA-Z]+://)?+(?:[^/?#@]*@)?([^/?#:]+)(?::(\d*))?([^?#]*)(?:\?([^#]*))?"


def canonical_url(url: Column) -> Column:
    """One form for a page's URLs: host in lower case, path, sorted parameters.

    Scheme, ``www.``, user, default port, fragment and trailing slashes do not matter.  NULL without a host.
    """
    part = lambda i: F.coalesce(F.regexp_extract(url, _URL, i), F.lit(""))
    host = F.regexp_replace(F.lower(part(1)), r"^www\.", "")
    port = F.when(part(2).isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), part(2)))
    query = F.array_join(F.array_sort(F.filter(F.split(part(4), "&"), lambda p: p != "")), "&")
    return F.when(host != "", F.concat(host, port, F.regexp_replace(part(3), "/+$", ""),
                                       F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def plain_headers(headers: Column) -> Column:
    """Headers under lower-case names; of names that differ in case alone, the first counts."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    value = lambda name: F.get(F.filter(entries, lambda e: F.lower(e["key"]) == name), F.lit(0))["value"]
    return F.map_from_arrays(names, F.transform(names, value))


def validators_agree(answer: Column, stored: Column) -> Column:
    """The answer's ETag, or without one its Last-Modified, equals the stored one; with neither, nothing differs."""
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    same = lambda a, b: F.coalesce(a == b, F.lit(False))
    return (F.when(answer["etag"].isNotNull(), same(tag(answer), tag(stored)))
            .when(answer["last-modified"].isNotNull(), same(answer["last-modified"], stored["last-modified"]))
            .otherwise(True))


def merged_headers(answer: Column, stored: Column) -> Column:
    """The stored headers, updated by those that a 304 answer may change."""
    news = F.map_filter(answer, lambda name, _: ~name.isin(*FIXED_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(news, name)), news)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per capture with status 304: what it stands for.

    ``captures`` has record_id, url, captured_at, status, headers (a map) and body; other columns are ignored.
    The result has record_id, ``canonical_url``, captured_at, ``outcome``, ``response_id``, ``headers``, and the
    ``body_bytes`` and ``body_sha256`` of the response.  Outcomes are:

    - ``resolved``;
    - ``validators differ``: response_id names the latest response, the rest is NULL;
    - ``no earlier response``: also for captures without a usable URL or time.

    Earlier means before the capture's own time.  Of responses at one time, that with the largest record_id
    counts.  A response needs a body, which may be empty.  Repeated rows are resolved one by one.
    """
    usable = F.col("canonical_url").isNotNull() & F.col("captured_at").isNotNull()
    full = F.coalesce((F.col("status") == FULL_RESPONSE) & F.col("body").isNotNull() & usable, F.lit(False))
    response = F.struct(F.col("record_id").alias("id"), "headers", F.octet_length("body").cast("long").alias("bytes"),
                        F.sha2(F.col("body").cast("binary"), 256).alias("sha256"))
    rows = (captures.select("record_id", canonical_url(F.col("url")).alias("canonical_url"), "captured_at", "status",
                            plain_headers(F.col("headers")).alias("headers"), "body")
            .withColumn("full", full).filter(F.col("full") | (F.col("status") == NOT_MODIFIED))
            .withColumn("response", F.when(F.col("full"), response))
            .withColumn("headers", F.when(~F.col("full"), F.col("headers"))).drop("body", "status")
            .withColumn("seat", F.monotonically_increasing_id()))
    order = ["captured_at", "full", "record_id", "seat"]          # answers come before responses of the same time
    rows = staged(rows.repartitionByRange("canonical_url", *order).withColumn("range", F.spark_partition_id()), "captures")

    so_far = Window.partitionBy("range", "canonical_url").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("canonical_url").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max_by("response", F.when(F.col("full"), F.struct(*order)))
    # Only the first URL of a range can continue from earlier ones, so there is at most one row per range.
    carried = (rows.filter("canonical_url IS NOT NULL").groupBy("canonical_url", "range").agg(latest.alias("latest"))
               .withColumn("carried", F.last("latest", ignorenulls=True).over(before))
               .filter("carried IS NOT NULL").drop("latest"))
    found = (rows.withColumn("within", F.last("response", ignorenulls=True).over(so_far)).filter("NOT full")
             .join(F.broadcast(carried), ["canonical_url", "range"], "left")
             .withColumn("stored", F.when(usable, F.coalesce("within", "carried"))))
    stored = F.col("stored")
    outcome = (F.when(stored.isNull(), "no earlier response")
               .when(validators_agree(F.col("headers"), stored["headers"]), "resolved").otherwise("validators differ"))
    resolved = lambda value: F.when(F.col("outcome") == "resolved", value)
    return found.withColumn("outcome", outcome).select(
        "record_id", "canonical_url", "captured_at", "outcome", stored["id"].alias("response_id"),
        resolved(merged_headers(F.col("headers"), stored["headers"])).alias("headers"),
        resolved(stored["bytes"]).alias("body_bytes"), resolved(stored["sha256"]).alias("body_sha256"))

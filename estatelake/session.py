"""Spark session set-up for the lake: UTC clock, adaptive execution, object store and work folder."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Session settings every lake job relies on.  Timestamps are rendered and parsed in UTC, and
# adaptive execution re-plans joins and shuffle sizes from runtime statistics.
LAKE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app: str = "estatelake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the lake's settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**LAKE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC, as every lake table stores UTC times."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def object_store_conf(endpoint: str, access_key: str, secret_key: str, path_style: bool = True,
                      ssl: bool | None = None) -> dict[str, str]:
    """Settings that point ``s3a://`` lake paths at an S3-compatible store.

    Pass the result as ``conf`` to :func:`build_session`.  The ``hadoop-aws`` package must be on
    the classpath.
    """
    conf = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.aws.credentials.provider":
            "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
        "spark.sql.session.timeZone": "UTC",
    }
    if ssl is None:
        ssl = endpoint.startswith("https://")
    conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] = str(ssl).lower()
    return conf


def run_stamp(now: datetime | None = None) -> str:
    """A sortable, unique name for one run: UTC time to the microsecond plus a random suffix."""
    now = now or datetime.now(timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs write their tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without one gets a fresh
    private folder, which also becomes its checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lake jobs")
    folder = tempfile.mkdtemp(prefix="estatelake-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder below the work root for one run of ``name``."""
    return f"{work_root(spark)}/{name}/{run_stamp()}"

"""Optional mirror of lake tables in a relational warehouse, over JDBC.

The JDBC driver jar of the warehouse must be on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Warehouse:
    """Connection settings of a JDBC warehouse."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def jdbc_options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.options}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


def quote_table_name(name: str, quote: str = '"') -> str:
    """Quote a possibly dotted table name part by part, doubling quotes inside each part."""
    parts = name.split(".")
    return ".".join(quote + part.replace(quote, quote * 2) + quote for part in parts)


def read_warehouse(spark: SparkSession, wh: Warehouse, table: str | None = None, query: str | None = None,
                   partition_column: str | None = None, lower_bound: int | None = None,
                   upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a warehouse table, or the result of a query the database runs itself.

    Large tables should be read in parallel by giving a numeric ``partition_column`` with bounds.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").options(**wh.jdbc_options())
    if table is not None:
        reader = reader.option("dbtable", quote_table_name(table))
    else:
        reader = reader.option("query", query)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def warehouse_marks(spark: SparkSession, wh: Warehouse, table: str = "fact_house") -> DataFrame:
    """Highest offset per topic partition of a warehouse table, computed by the database."""
    query = f'SELECT "topic", "partition", MAX("offset") AS "max_offset" FROM {quote_table_name(table)} GROUP BY "topic", "partition"'
    return read_warehouse(spark, wh, query=query)


def write_warehouse(df: DataFrame, wh: Warehouse, table: str, mode: str = "append",
                    column_types: str | None = None, num_partitions: int | None = None) -> None:
    """Mirror a DataFrame into a warehouse table by append or overwrite.

    Each task commits its own rows, so a failed job can leave part of an append behind.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    writer = df.write.format("jdbc").options(**wh.jdbc_options()).option("dbtable", quote_table_name(table))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.mode(mode).save()

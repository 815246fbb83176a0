"""The relational statistics, cell and catalog tables over a JDBC connection.

Reads are split into ``num_partitions`` range queries on a numeric column
(``dataset_id`` for statistics), so many executors read at once and each
query uses the table's index on that column.  Writes go out in batches of
``batch_size`` rows per round trip, with at most ``num_partitions``
connections open at once.  The JDBC driver of the database must be on the
cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows per insert round trip; the load this replaces committed this many at a time.
DEFAULT_BATCH_SIZE = 100_000


def _options(url: str, properties: dict[str, str] | None) -> dict[str, str]:
    return {"url": url, **(properties or {})}


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database."""
    row = (spark.read.format("jdbc").options(**_options(url, properties))
           .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
           .load().first())
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                    num_partitions: int = 64, bounds: tuple[int, int] | None = None,
                    fetch_size: int = 10_000,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` as ``num_partitions`` parallel range scans on ``partition_column``.

    Filters and column selections on the result are pushed into each query.
    """
    lo, hi = bounds or column_bounds(spark, url, table, partition_column, properties)
    return (spark.read.format("jdbc").options(**_options(url, properties))
            .option("dbtable", table)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lo)).option("upperBound", str(hi + 1))
            .option("numPartitions", str(num_partitions))
            .option("fetchsize", str(fetch_size))
            .load())


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "append",
                     batch_size: int = DEFAULT_BATCH_SIZE, num_partitions: int = 16,
                     truncate: bool = False,
                     properties: dict[str, str] | None = None) -> None:
    """Write ``df`` into ``table`` in batches over at most ``num_partitions`` connections.

    ``mode="overwrite"`` with ``truncate=True`` empties the table and keeps
    its definition, indexes and grants.
    """
    (df.write.format("jdbc").options(**_options(url, properties))
       .option("dbtable", table)
       .option("batchsize", str(batch_size))
       .option("numPartitions", str(num_partitions))
       .option("truncate", "true" if truncate else "false")
       .option("isolationLevel", "READ_COMMITTED")
       .mode(mode).save())

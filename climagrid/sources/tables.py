"""Reading the named Parquet tables of a folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climagrid.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet``.

    Known tables are read with their declared schema, so a file whose columns
    drift fails at the scan instead of deep inside a job; column pruning and
    filter pushdown still reach the Parquet reader.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` as Parquet and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

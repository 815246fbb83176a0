"""Header CSV and tab-separated COPY text, read and written with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climagrid.schema import STAT_COLUMNS

STAT_CSV_SCHEMA = T.StructType([
    T.StructField("dataset_id", T.IntegerType()),
    T.StructField("coordinate_hash", T.StringType()),
    T.StructField("warming_scenario", T.StringType()),
    T.StructField("low_value", T.DecimalType(6, 1)),
    T.StructField("mid_value", T.DecimalType(6, 1)),
    T.StructField("high_value", T.DecimalType(6, 1)),
])

DATASET_CSV_COLUMNS = ["id", "slug", "name", "description", "parent_category",
                       "sub_category", "model", "unit"]


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV; fields with commas, quotes or line breaks are quoted with
    doubled quotes; NULL is an empty field and an empty string is quoted.
    Leading and trailing spaces are written as they are (Spark trims them on
    write by default), so text keys survive the round trip."""
    (df.write.mode("errorifexists").option("header", True).option("quote", '"')
       .option("escape", '"').option("nullValue", None).option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("encoding", "UTF-8").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Header CSV with the given schema; multi-line quoted fields are allowed."""
    return (spark.read.schema(schema).option("header", True).option("quote", '"')
            .option("escape", '"').option("multiLine", True).option("mode", "FAILFAST")
            .csv(path))


def export_tables(catalog: DataFrame, cells: DataFrame, facts: DataFrame, out_dir: str) -> dict:
    """Write the datasets, coordinates and statistics CSV files under ``out_dir``."""
    paths = {"datasets": f"{out_dir}/datasets", "coordinates": f"{out_dir}/coordinates",
             "statistics": f"{out_dir}/statistics"}
    write_csv(catalog.select(*DATASET_CSV_COLUMNS), paths["datasets"])
    write_csv(cells.select("coordinate_hash", "grid"), paths["coordinates"])
    write_csv(facts.select(*STAT_COLUMNS), paths["statistics"])
    return paths


# Older statistics layout in COPY text: tab separated, NULL written as \N.
COPY_COLUMNS = ["dataset_id", "coordinate_hash", "warming_scenario", "pctl10", "mean", "pctl90"]


def write_copy_text(df: DataFrame, path: str) -> None:
    """Write rows as COPY text (tabs between fields, ``\\N`` for NULL)."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in df.columns]
    df.select(F.concat_ws("\t", *fields).alias("value")).write.mode("errorifexists").text(path)


def load_copy_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read older-layout COPY text into statistics columns.

    Returns (rows, rejected): lines with the wrong number of fields are
    rejected, never loaded.  ``\\N`` is NULL and an empty field an empty
    string.  Values are cast strictly, so a malformed number fails the load.
    """
    lines = spark.read.text(path)
    fields = lines.select(F.split(F.col("value"), "\t").alias("f"), "value")
    ok = F.size("f") == len(COPY_COLUMNS)
    rejected = fields.where(~ok).select("value")

    def field(i: int):
        v = F.get(F.col("f"), i)
        return F.when(v == "\\N", F.lit(None)).otherwise(v)

    typed = fields.where(ok).select(
        field(0).cast("int").alias("dataset_id"),
        field(1).alias("coordinate_hash"),
        field(2).alias("warming_scenario"),
        field(3).cast("decimal(6,1)").alias("low_value"),
        field(4).cast("decimal(6,1)").alias("mid_value"),
        field(5).cast("decimal(6,1)").alias("high_value"))
    return typed, rejected


ADDRESS_CSV_SCHEMA = T.StructType([
    T.StructField("pf_id", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("country", T.StringType()),
])

GEOCODED_CSV_SCHEMA = T.StructType(ADDRESS_CSV_SCHEMA.fields + [
    T.StructField("place_name", T.StringType()), T.StructField("long", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])


def read_address_csv(spark: SparkSession, path: str) -> DataFrame:
    """Address CSV: an empty field is NULL (a miss when it is the city)."""
    return (spark.read.schema(ADDRESS_CSV_SCHEMA).option("header", True)
            .option("escape", '"').option("multiLine", True).csv(path))

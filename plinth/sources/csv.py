"""CSV sources and sinks: survey exports, headerless postings, device count
exports and day,count reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from plinth.functions.ids import normalize_device_id, parse_count
from plinth.schemas import DEVICE_EXPORT_SCHEMA, POSTING_SCHEMA
from plinth.session import is_local_path, local_os_path


def wide_numeric_schema(names: list[str]) -> T.StructType:
    """First column string, every other column double."""
    return T.StructType([T.StructField(names[0], T.StringType(), True)] +
                        [T.StructField(n, T.DoubleType(), True) for n in names[1:]])


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """A survey export with a header: the header names the columns, the first
    is a string id and the rest are doubles (typed by position).  All files must
    have the same header: one that differs fails the read instead of moving
    values to other columns."""
    names = spark.read.option("header", True).csv(path).columns
    return (spark.read.schema(wide_numeric_schema(names))
            .option("header", True).option("enforceSchema", False).csv(path))


def read_postings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless six-field postings; empty optional fields become null."""
    return (spark.read.schema(POSTING_SCHEMA).option("header", False)
            .option("mode", "PERMISSIVE").csv(path))


def read_count_csv(spark: SparkSession, path: str, key: str = "idfa", count: str = "_col1",
                   key_name: str = "idfa", count_name: str = "count") -> DataFrame:
    """A quoted export with a header: the key trimmed, unquoted once and
    lower-cased, the count typed (null unless a base-10 integer).  Other
    columns, including partition folders, pass through."""
    reader = spark.read.option("header", True)
    if os.path.isdir(local_os_path(path)) if is_local_path(path) else not path.endswith(".csv"):
        reader = reader.option("basePath", path)
    raw = reader.csv(path)
    rest = [c for c in raw.columns if c not in (key, count)]
    return raw.select(*rest, normalize_device_id(F.col(key)).alias(key_name),
                      parse_count(F.col(count)).alias(count_name))


def read_device_exports(spark: SparkSession, root: str) -> DataFrame:
    """Quoted per-device count exports under ``platform=<P>/kind=<K>/``.

    Each file has a header ``idfa,_col1``.  Returns ``platform, kind, idfa,
    count`` with the id normalized and the count typed (null when not an
    integer).
    """
    schema = T.StructType(list(DEVICE_EXPORT_SCHEMA.fields) + [
        T.StructField("platform", T.StringType()), T.StructField("kind", T.StringType())])
    raw = (spark.read.schema(schema).option("header", True)
           .option("basePath", root).csv(root))
    return normalize_exports(raw)


def normalize_exports(raw: DataFrame) -> DataFrame:
    """Normalize raw export rows ``platform, kind, idfa, _col1``."""
    return raw.select("platform", "kind",
                      normalize_device_id(F.col("idfa")).alias("idfa"),
                      parse_count(F.col("_col1")).alias("count"))


def write_csv_report(df: DataFrame, path: str, order_by: list[str],
                     partition_by: list[str] | None = None) -> None:
    """Sorted CSV with a header.  With ``partition_by`` each group is its own
    report folder and rows are sorted inside it."""
    if partition_by:
        (df.repartition(*partition_by).sortWithinPartitions(*partition_by, *order_by)
         .write.mode("errorifexists").partitionBy(*partition_by)
         .option("header", True).csv(path))
    else:
        df.orderBy(*order_by).write.mode("errorifexists").option("header", True).csv(path)


def write_scaled_copy(df: DataFrame, path: str, copies: int = 11) -> None:
    """Write the table ``copies`` times over as CSV with a header (the
    original plus ``copies - 1`` repeats), scanning the source once."""
    (df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("_copy")
     .write.mode("errorifexists").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))

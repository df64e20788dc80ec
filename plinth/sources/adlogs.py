"""Ad event logs: the stored event table and hour directories of JSON lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plinth.functions.timeparts import YEAR_FIRST, hour_dir
from plinth.schemas import AD_EVENT_SCHEMA, AD_EVENT_TABLE_SCHEMA, REPORT_EVENT_COLUMNS
from plinth.sources.tables import read_table


def read_event_table(spark: SparkSession, root: str, name: str = "ad_events",
                     columns: list[str] | None = None) -> DataFrame:
    """The stored event log with its declared schema (no inference).

    ``columns`` narrows the read; by default the report columns are kept.
    """
    df = read_table(spark, root, name, schema=AD_EVENT_TABLE_SCHEMA)
    return df.select(*(columns or REPORT_EVENT_COLUMNS))


def hour_path(root: str, hour: datetime | str, order=YEAR_FIRST, shift_hours: int = 0) -> str:
    return f"{root.rstrip('/')}/{hour_dir(hour, order, shift_hours)}"


def read_hourly_json(spark: SparkSession, root: str, hour: datetime | str,
                     schema: T.StructType = AD_EVENT_SCHEMA, order=YEAR_FIRST,
                     missing_ok: bool = True) -> DataFrame:
    """One hour directory of JSON lines (plain or gzipped), local or remote.

    A missing hour is an empty table, or an error without ``missing_ok``; any
    other failure raises.  A malformed
    line becomes a row of nulls, which completeness filters drop.
    """
    path = hour_path(root, hour, order)
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as exc:
        if missing_ok and ("PATH_NOT_FOUND" in (exc.getCondition() or "") or "Path does not exist" in str(exc)):
            return spark.createDataFrame([], schema)
        raise


def write_hourly_parquet(df: DataFrame, root: str, hour: datetime | str,
                         order=YEAR_FIRST, shift_hours: int = 0) -> str:
    """Write one hour as Parquet; fails if that hour already exists."""
    path = hour_path(root, hour, order, shift_hours)
    df.write.mode("errorifexists").parquet(path)
    return path

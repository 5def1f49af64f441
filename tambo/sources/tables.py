"""Declared schemas of the stored tables and a reader that applies them.

Every table is read with its schema declared, never inferred, so that a file
with a drifting type fails loudly instead of silently changing a column.
Timestamps are local wall-clock time without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tambo.sources.store import read_stored

AREA_CODES = T.StructType([
    T.StructField("area_code", T.IntegerType()),
    T.StructField("volume_label", T.StringType()),
    T.StructField("price_label", T.StringType()),
    T.StructField("area_name", T.StringType()),
])

EVENT_WEEKS = T.StructType([
    T.StructField("week_start", T.DateType()),
    T.StructField("area_code", T.IntegerType()),
    T.StructField("event_kind", T.StringType()),
    T.StructField("note", T.StringType()),
])

DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("company_code", T.StringType()),
    T.StructField("producer_id", T.LongType()),
    T.StructField("area_code", T.IntegerType()),
    T.StructField("collected_on", T.DateType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("litres", T.DoubleType()),
    T.StructField("fat_pct", T.DoubleType()),
    T.StructField("price_per_litre", T.DoubleType()),
    T.StructField("channel", T.StringType()),
    T.StructField("remark", T.StringType()),
])

REPORT_CELLS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("company_code", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("header", T.StringType()),
    T.StructField("value", T.StringType()),
])

MONTHLY_FACTS = T.StructType([
    T.StructField("company_code", T.StringType()),
    T.StructField("region", T.IntegerType()),
    T.StructField("period", T.DateType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("area_code", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
])

FORECAST_ARCHIVE = T.StructType([
    T.StructField("company_code", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("monthly_forecast", T.DoubleType()),
    T.StructField("daily_forecast", T.DoubleType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
])

WEEKLY_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

REPORT_WORKBOOKS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "area_codes": AREA_CODES,
    "event_weeks": EVENT_WEEKS,
    "deliveries": DELIVERIES,
    "report_cells": REPORT_CELLS,
    "report_workbooks": REPORT_WORKBOOKS,
    "monthly_facts": MONTHLY_FACTS,
    "forecast_archive": FORECAST_ARCHIVE,
    "weekly_files": WEEKLY_FILES,
}

FACT_COLUMNS = [f.name for f in MONTHLY_FACTS.fields]
ARCHIVE_COLUMNS = [f.name for f in FORECAST_ARCHIVE.fields]
DELIVERY_COLUMNS = [f.name for f in DELIVERIES.fields]


def table_path(base: str, name: str) -> str:
    """Location of a stored table: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return read_stored(spark, table_path(base, name), SCHEMAS[name])

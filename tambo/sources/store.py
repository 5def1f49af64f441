"""Writing stored tables: append, rewrite after a delete, and text export.

Tables are Parquet folders. A rewrite publishes a new version of the table in
one step (see ``versions``), so a stop at any point leaves the old table or the
new one. From then on the table has versions: read it with ``read_stored`` (or
``read_table``) and add to it with ``append_rows``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tambo.functions.columns import csv_text, plain_number_text, shortest_sci_text
from tambo.sources import versions


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write (or replace) a Parquet table."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_rows(df: DataFrame, path: str, run: str | None = None) -> None:
    """Append rows to a Parquet table without touching existing files.

    All rows appear at once if the table has versions or a ``run`` is named. A
    run's rows are added once, however often the step is repeated.
    """
    now = versions.current(df.sparkSession, path)
    if run is None and not now.number:
        df.write.mode("append").parquet(path)
    elif run is None or run not in now.runs:
        versions.publish(df.sparkSession, path, [versions.write_data(df, path)], run=run)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the current version of a stored Parquet table with its declared schema."""
    folders = versions.locations(path, versions.current(spark, path))
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def rewrite_table(spark: SparkSession, path: str, schema: T.StructType, change: Callable[[DataFrame], DataFrame], run: str | None = None) -> None:
    """Replace the table at ``path`` with what ``change`` makes of its rows, in one step.

    Rows that other writers add meanwhile stay as they are. Should another
    writer replace the rows meanwhile, this rewrite fails and changes nothing.
    """
    read = versions.current(spark, path)
    before = spark.read.schema(schema).parquet(*versions.locations(path, read)) if read.folders else spark.createDataFrame([], schema)
    versions.publish(spark, path, [versions.write_data(change(before), path)], read.folders, run)


def compact_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fold a table's small files into few large ones; the rows stay the same.

    Adaptive execution sizes the new files from the rows they hold.
    """
    rewrite_table(spark, path, schema, lambda rows: rows.hint("rebalance"))


def _text_field(field: T.StructField, sci: str | None) -> F.Column:
    name = field.name
    if isinstance(field.dataType, T.DateType):
        return F.date_format(name, "yyyy-MM-dd")
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(name, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
        return plain_number_text(sci)
    if isinstance(field.dataType, T.StringType):
        return csv_text(name)
    return F.col(name).cast("string")


def csv_lines(df: DataFrame, sep: str = ";") -> DataFrame:
    """One text line per row: ``sep``-separated, empty nulls, decimal commas."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType))]
    staged = df.select("*", *[shortest_sci_text(F.col(c).cast("double")).alias(f"__sci_{c}") for c in numeric])
    fields = [
        F.coalesce(_text_field(f, f"__sci_{f.name}" if f.name in numeric else None), F.lit(""))
        for f in df.schema.fields
    ]
    return staged.select(F.concat_ws(sep, *fields).alias("line"))


def export_csv(df: DataFrame, folder: str, sep: str = ";") -> str:
    """Write ``df`` as one UTF-8 text file with a byte-order mark and a header.

    Formatting runs in parallel; only the final write is a single task, which
    a spreadsheet export needs (one file, header first). Returns the folder.
    """
    spark = df.sparkSession
    header = spark.createDataFrame([("\ufeff" + sep.join(df.columns), 0)], "line string, _k int")
    body = csv_lines(df, sep).withColumn("_k", F.lit(1))
    out = header.unionByName(body).repartition(1).sortWithinPartitions("_k").select("line")
    out.write.mode("overwrite").text(folder)
    return folder


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of an exported text file, without the byte-order mark."""
    return spark.read.text(folder).select(F.regexp_replace("value", "^\ufeff", "").alias("line"))

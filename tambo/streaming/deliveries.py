"""Streaming loads of delivery records.

``start_first_record_dedup`` keeps the first record of every delivery id as
records arrive (in ``recorded_at`` order) and appends it to a clean table.
Each micro-batch takes the earliest record per id with a JVM aggregate and
drops ids that any earlier batch has emitted, however long ago. That reads one
column of the clean table per batch, so give batches a size that is worth it.

``start_weekly_rollup`` reads the clean table as a stream, sends records that
arrive after their week's deadline (week start + 14 days) to a side table and
aggregates the rest per company and week in a single stateful aggregation
(chained stateful aggregations would treat the rows one emits as late input to
the next). The watermark is on the deadline, so each week is emitted exactly
once, when no on-time record can still come.
Both sinks are file sinks with checkpoints: a restart resumes where the last
committed batch ended, without losing or repeating rows. A stateful query
fixes its number of state partitions from ``spark.sql.shuffle.partitions``
when it first starts, so size that setting for the cluster beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tambo.functions.columns import week_monday
from tambo.sources.tables import DELIVERIES, DELIVERY_COLUMNS

# A week's records count when they arrive before week start + this many days.
WEEK_DEADLINE_DAYS = 14

CLEAN_SCHEMA = T.StructType(list(DELIVERIES.fields) + [T.StructField("batch_id", T.LongType())])


def delivery_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivery records arriving as Parquet files under ``landing``."""
    reader = spark.readStream.schema(DELIVERIES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("recursiveFileLookup", "true").parquet(landing)


def _first_per_id(batch: DataFrame) -> DataFrame:
    """Earliest record of each id within one batch (a partial aggregate, JVM-side)."""
    rest = [c for c in DELIVERY_COLUMNS if c not in ("delivery_id", "recorded_at")]
    first = F.min(F.struct("recorded_at", *rest)).alias("_r")
    return batch.groupBy("delivery_id").agg(first).select("delivery_id", "_r.*").select(*DELIVERY_COLUMNS)


def _dedup_batch(spark: SparkSession, clean_dir: str):
    """Process one micro-batch: keep ids not emitted before, publish them once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        clean = spark.read.schema(CLEAN_SCHEMA).parquet(clean_dir)
        if not clean.where(F.col("batch_id") == batch_id).isEmpty():
            return  # published before a crash; streams may have read these files already
        new = _first_per_id(batch).join(clean.select("delivery_id"), "delivery_id", "left_anti")
        out = new.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
        out.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(clean_dir)

    return run


def start_first_record_dedup(spark: SparkSession, landing: str, clean_dir: str, checkpoint: str,
                             files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Continuously append first records to the clean delivery table.

    The clean table is partitioned by ``batch_id``, and a batch's partition
    appears whole. A batch replayed after a failure leaves a published partition
    as it is, so no id is emitted twice and no reader counts a row twice.
    """
    spark.createDataFrame([], CLEAN_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(clean_dir)
    w = delivery_stream(spark, landing, files_per_batch).writeStream.foreachBatch(_dedup_batch(spark, clean_dir))
    w = w.option("checkpointLocation", f"{checkpoint}/stream")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_clean(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The clean delivery table written by :func:`start_first_record_dedup`."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(clean_dir).select(*DELIVERY_COLUMNS)


def _with_deadline(stream: DataFrame) -> DataFrame:
    week = week_monday("collected_on")
    deadline = F.date_add(week, WEEK_DEADLINE_DAYS).cast("timestamp_ntz")
    possible = F.col("collected_on") <= F.col("recorded_at").cast("date")  # a mistyped future date would close all open weeks
    return stream.withColumn("week", week).withColumn("_deadline", deadline).withColumn(
        "_on_time", (F.col("recorded_at") < F.col("_deadline")) & possible
    )


def weekly_totals_stream(stream: DataFrame) -> DataFrame:
    """Per company and week: litres, counted records and distinct producers.

    One streaming aggregation, whose state per company-week is three numbers
    and the set of producer ids seen that week (bounded by the company's
    producers, not by its rows). State ends once the week's deadline passes.
    """
    rows = _with_deadline(stream).where(F.col("_on_time"))
    rows = rows.withColumn("_close", F.col("_deadline").cast("timestamp")).withWatermark("_close", "14 days")
    return rows.groupBy("company_code", "week", "_close").agg(
        F.sum("litres").alias("volume"), F.count("*").alias("deliveries"), F.collect_set("producer_id").alias("_producers")
    ).select("company_code", "week", "volume", "deliveries", F.size("_producers").cast("bigint").alias("producers"))


def late_records_stream(stream: DataFrame) -> DataFrame:
    """Records that arrived after their week's deadline, or before the day on which they say they were collected."""
    return _with_deadline(stream).where(~F.col("_on_time")).select(*DELIVERY_COLUMNS, "week")


def start_weekly_rollup(spark: SparkSession, clean_dir: str, out_dir: str, late_dir: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Stream the clean delivery table into weekly totals and a late-record side table.

    Leave ``files_per_batch`` unset when reading a file-sink output: each batch
    then takes whole upstream batches, so the watermark never runs ahead of
    rows that arrived together.
    """
    stream = delivery_stream(spark, clean_dir, files_per_batch)
    queries = []
    for df, path, name in ((weekly_totals_stream(stream), out_dir, "weekly"), (late_records_stream(stream), late_dir, "late")):
        w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.start())
    return queries[0], queries[1]

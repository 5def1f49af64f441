"""Streaming load of report workbooks as editions arrive.

Each arriving file holds the decoded cells of one or more editions (a
company's volume workbook and its same-day price workbook). Every micro-batch
validates its files, quarantines the bad ones, builds the edition facts (left
join to prices) and appends the rows that are newer than the fact table's
mark. Editions inside a batch are taken in publication order, each raising
the mark for the next one, exactly as a sequence of batch loads would.

A batch's rows are first written to a log partitioned by ``batch_id`` and then
appended to the fact table where they are newer than its mark at that moment.
A batch replayed after a crash takes its logged rows; if they had reached the
fact table, the mark has moved past them and nothing is appended again. Batch
loads and the stream can therefore take turns on one table. The checkpoint
remembers which files were processed, so a restart only picks up new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tambo.operators import reports as R
from tambo.sources import store
from tambo.sources.tables import MONTHLY_FACTS, REPORT_CELLS

APPENDED_COLUMNS = ["file_path", *R.FACT_ORDER]
APPENDED_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType())] + [MONTHLY_FACTS[c] for c in R.FACT_ORDER] + [T.StructField("batch_id", T.LongType())]
)


def edition_rows_after_marks(cells: DataFrame, areas: DataFrame, mark) -> tuple[DataFrame, DataFrame]:
    """Rows each edition appends given a starting mark, and the file status.

    An edition appends its periods later than the mark left by the editions
    before it (in order of publication date, then company).
    """
    status = R.file_status(cells)
    ok = status.where((F.col("status") == "ok") & (F.col("kind") == "volume"))
    vol = R.volume_cells_long(cells, areas, status).join(ok.select("file_path", "published"), "file_path")
    prices = status.where((F.col("status") == "ok") & (F.col("kind") == "price")).select(
        F.col("file_path").alias("_pf"), "company_code", "published"
    )
    price_rows = R.price_cells_long(cells, areas, status).join(
        prices.withColumnRenamed("_pf", "file_path"), ["file_path", "company_code"]
    ).select("company_code", "published", "period", "area_code", "price")
    rows = vol.join(price_rows, ["company_code", "published", "period", "area_code"], "left")
    editions = rows.groupBy("file_path", "company_code", "published").agg(F.max("period").alias("_emax"))
    order = Window.orderBy("published", "company_code", "file_path").rowsBetween(Window.unboundedPreceding, -1)
    editions = editions.withColumn("_prior", F.max("_emax").over(order))
    start = F.lit(mark).cast("date")
    editions = editions.withColumn("_mark", F.greatest(start, F.col("_prior")) if mark is not None else F.col("_prior"))
    out = rows.join(editions.select("file_path", "_mark"), "file_path").where(
        F.col("_mark").isNull() | (F.col("period") > F.col("_mark"))
    )
    return out.select(*APPENDED_COLUMNS), status


def _process_batch(spark: SparkSession, areas_path: str, facts_path: str, out_dir: str, quarantine_dir: str):
    def logged(batch_id: int) -> DataFrame:
        return spark.read.schema(APPENDED_SCHEMA).parquet(out_dir).where(F.col("batch_id") == batch_id)

    def write(rows: DataFrame, batch_id: int, path: str) -> None:
        out = rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
        out.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)

    def run(batch: DataFrame, batch_id: int) -> None:
        facts = store.read_stored(spark, facts_path, MONTHLY_FACTS)
        if logged(batch_id).isEmpty():
            mark = facts.agg(F.max("period")).first()[0]
            cells = batch.persist()
            rows, status = edition_rows_after_marks(cells, spark.read.parquet(areas_path), mark)
            write(status.where(F.col("status") != "ok"), batch_id, quarantine_dir)
            write(rows, batch_id, out_dir)
            cells.unpersist()
        new = R.newer_than_mark(logged(batch_id), facts)
        store.append_rows(new.select(*MONTHLY_FACTS.fieldNames()), facts_path)

    return run


def start_report_ingest(spark: SparkSession, landing: str, areas_path: str, facts_path: str, out_dir: str,
                        quarantine_dir: str, checkpoint: str, available_now: bool = True,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Stream arriving edition files into the fact table at ``facts_path``.

    Each batch reads the table's current mark. ``out_dir`` logs the appended
    rows with the edition they came from. A batch may hold many editions; they
    are applied in publication order.
    """
    spark.createDataFrame([], APPENDED_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(out_dir)
    reader = spark.readStream.schema(REPORT_CELLS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)
    w = stream.writeStream.foreachBatch(_process_batch(spark, areas_path, facts_path, out_dir, quarantine_dir)).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()

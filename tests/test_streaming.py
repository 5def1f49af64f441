"""Streaming jobs on small made-up delivery files and on stored report cells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tambo.plans import ingest as I
from tambo.sources.tables import DELIVERIES, MONTHLY_FACTS, table_path
from tambo.streaming import deliveries as SD
from tambo.streaming import reports as SR


def _row(i, recorded, litres):
    # Made-up pickup records; only the id, arrival time and litres matter here.
    return (i, "A", 100 + i, 3, dt.date(2021, 3, 1), recorded, litres, 3.5, 1000.0, "ruta", None)


def test_first_record_kept_across_and_within_batches(spark, tmp_path):
    landing, clean, ckpt = str(tmp_path / "landing"), str(tmp_path / "clean"), str(tmp_path / "ckpt")
    t = dt.datetime(2021, 3, 1, 8)
    first_file = [
        _row(1, t, 10.0),
        _row(1, t + dt.timedelta(hours=5), 12.0),   # revision in the same file
        _row(2, t + dt.timedelta(hours=1), 20.0),
    ]
    second_file = [
        _row(2, t + dt.timedelta(days=3), 25.0),    # later revision: ignored
        _row(1, t, 10.0),                           # re-sent copy of the first record: ignored
        _row(3, t + dt.timedelta(days=3), 30.0),
        _row(4, t + dt.timedelta(days=90), 40.0),
    ]
    spark.createDataFrame(first_file, DELIVERIES).coalesce(1).write.mode("append").parquet(landing)
    SD.start_first_record_dedup(spark, landing, clean, ckpt).awaitTermination()
    spark.createDataFrame(second_file, DELIVERIES).coalesce(1).write.mode("append").parquet(landing)
    SD.start_first_record_dedup(spark, landing, clean, ckpt).awaitTermination()
    got = {r["delivery_id"]: r["litres"] for r in SD.read_clean(spark, clean).collect()}
    assert got == {1: 10.0, 2: 20.0, 3: 30.0, 4: 40.0}
    # a restart with nothing new adds nothing
    SD.start_first_record_dedup(spark, landing, clean, ckpt).awaitTermination()
    assert SD.read_clean(spark, clean).count() == 4
    # a copy that is sent again 90 days later is still known, even beside newer records
    spark.createDataFrame([_row(2, t + dt.timedelta(days=91), 20.0), _row(1, t, 10.0)], DELIVERIES).write.mode("append").parquet(landing)
    SD.start_first_record_dedup(spark, landing, clean, ckpt).awaitTermination()
    assert SD.read_clean(spark, clean).count() == 4


def test_weekly_stream_splits_late_records(spark, tmp_path):
    clean, out, late, ckpt = (str(tmp_path / n) for n in ("clean", "weekly", "late", "ckpt"))
    monday = dt.date(2021, 3, 1)
    rows = [
        (1, "A", 11, 3, monday, dt.datetime(2021, 3, 2, 6), 10.0, 3.5, 1000.0, "ruta", None),
        (2, "A", 12, 3, monday + dt.timedelta(days=2), dt.datetime(2021, 3, 14, 23), 5.0, 3.5, 1000.0, "ruta", None),
        (3, "A", 12, 3, monday + dt.timedelta(days=3), dt.datetime(2021, 3, 15, 0), 7.0, 3.5, 1000.0, "ruta", None),
        # made-up far-future record that moves the watermark past the week
        (4, "Z", 1, 3, dt.date(2030, 1, 7), dt.datetime(2030, 1, 7, 6), 1.0, 3.5, 1000.0, "ruta", None),
    ]
    spark.createDataFrame(rows, DELIVERIES).coalesce(1).write.mode("append").parquet(clean)
    for q in SD.start_weekly_rollup(spark, clean, out, late, ckpt):
        q.awaitTermination()
    weeks = {(r["company_code"], r["week"]): (r["volume"], r["deliveries"], r["producers"]) for r in spark.read.parquet(out).collect()}
    assert weeks == {("A", monday): (15.0, 2, 2)}
    assert [r["delivery_id"] for r in spark.read.parquet(late).collect()] == [3]


def test_a_replayed_batch_leaves_published_files_alone(spark, tmp_path):
    clean = str(tmp_path / "clean")
    spark.createDataFrame([], SD.CLEAN_SCHEMA).write.partitionBy("batch_id").parquet(clean)
    batch = spark.createDataFrame([_row(1, dt.datetime(2021, 3, 1, 8), 10.0)], DELIVERIES)
    files = []
    for _ in range(2):
        SD._dedup_batch(spark, clean)(batch, 0)
        files.append(sorted(str(p) for p in (tmp_path / "clean").rglob("*.parquet")))
    assert files[0] == files[1]
    assert SD.read_clean(spark, clean).count() == 1


def test_report_stream_appends_to_the_fact_table_and_sees_other_loads(spark, sf01, tmp_path):
    landing, facts, out, bad, ckpt = (str(tmp_path / n) for n in ("landing", "facts", "log", "bad", "ckpt"))
    status = I.status(spark, sf01).where("status = 'ok' and kind = 'volume'")
    company = status.groupBy("company_code").count().orderBy(F.desc("count"), "company_code").first()[0]
    editions = [r["file_path"] for r in status.where(F.col("company_code") == company).orderBy("published").collect()]
    cells = I.cells(spark, sf01)
    spark.createDataFrame([], MONTHLY_FACTS).write.parquet(facts)

    def arrive(path):
        cells.where(F.col("file_path") == path).coalesce(1).write.mode("append").parquet(landing)
        SR.start_report_ingest(spark, landing, table_path(sf01, "area_codes"), facts, out, bad, ckpt).awaitTermination()
        return spark.read.parquet(facts)

    first = arrive(editions[0])
    n = first.count()
    assert n > 0 and n == spark.read.parquet(out).count()
    # another load (a made-up row) moves the mark beyond every later edition
    later = first.limit(1).withColumn("period", F.lit(dt.date(2090, 1, 1)))
    spark.createDataFrame(later.collect(), MONTHLY_FACTS).write.mode("append").parquet(facts)
    assert arrive(editions[-1]).count() == n + 1
    # a replay of the first batch appends nothing
    SR._process_batch(spark, table_path(sf01, "area_codes"), facts, out, bad)(cells.where(F.col("file_path") == editions[0]), 0)
    assert spark.read.parquet(facts).count() == n + 1


def test_a_future_date_goes_to_the_side_table(spark):
    import datetime as dt

    from tambo.sources.tables import DELIVERIES
    from tambo.streaming import deliveries as SD

    rows = [(i, "A", 1, 5, day, dt.datetime(2023, 1, 3, 9), 10.0, None, None, "ruta", None)
            for i, day in enumerate([dt.date(2023, 1, 2), dt.date(2023, 1, 3), dt.date(2032, 1, 2)])]
    records = spark.createDataFrame(rows, DELIVERIES)
    assert [r.delivery_id for r in SD.late_records_stream(records).collect()] == [2]
    assert [(r.week, r.deliveries) for r in SD.weekly_totals_stream(records).collect()] == [(dt.date(2023, 1, 2), 2)]

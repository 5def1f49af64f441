"""Jobs over raw delivery records and the weekly summary files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.functions.quantiles import exact_medians
from tambo.operators import deliveries as D
from tambo.operators import weekly as WF
from tambo.session import ensure_checkpoint_dir, new_work_dir
from tambo.sources import store
from tambo.sources import weekly as W
from tambo.sources.tables import DELIVERY_COLUMNS, read_table


def raw(spark: SparkSession, base: str) -> DataFrame:
    """The raw delivery records."""
    return read_table(spark, base, "deliveries")


def areas(spark: SparkSession, base: str) -> DataFrame:
    """The area crosswalk."""
    return read_table(spark, base, "area_codes")


def clean(spark: SparkSession, base: str) -> DataFrame:
    """Usable deliveries with the columns the rollups read."""
    return D.clean_deliveries(raw(spark, base), areas(spark, base), D.ROLLUP_COLUMNS)


def validate_deliveries(spark: SparkSession, base: str, out_dir: str) -> dict[str, int]:
    """Write the clean delivery table and the quarantine (with reasons); return counts."""
    ensure_checkpoint_dir(spark)
    flagged = D.validated(raw(spark, base), areas(spark, base)).checkpoint(eager=True)
    store.write_table(flagged.where(F.col("reason").isNull()).select(*DELIVERY_COLUMNS), f"{out_dir}/clean")
    store.write_table(flagged.where(F.col("reason").isNotNull()).select(*DELIVERY_COLUMNS, "reason"), f"{out_dir}/quarantine")
    counts = D.validation_counts(flagged)
    print(f"delivery_validation: {counts}")
    return counts


def delivery_validation(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One usable record per pickup; quarantined records are written aside."""
    out_dir = out_dir or new_work_dir(spark, "delivery_validation")
    validate_deliveries(spark, base, out_dir)
    return spark.read.parquet(f"{out_dir}/clean")


def weekly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Weekly company totals in the layout of the weekly files, with the strike flag."""
    return D.weekly_rollup(D.latest_records(raw(spark, base), D.ROLLUP_COLUMNS), read_table(spark, base, "event_weeks"))


def delivery_monthly_facts(spark: SparkSession, base: str) -> DataFrame:
    """Monthly company-by-area facts built from delivery records."""
    return D.monthly_facts(clean(spark, base), areas(spark, base))


def producer_monthly_series(spark: SparkSession, base: str) -> DataFrame:
    """Monthly litres, deliveries and days of every producer."""
    return D.producer_series(clean(spark, base))


def event_week_impact(spark: SparkSession, base: str) -> DataFrame:
    """Volume of each disruption week against the four weeks before it."""
    return D.event_impact(D.latest_records(raw(spark, base), D.ROLLUP_COLUMNS), read_table(spark, base, "event_weeks"))


def producer_churn(spark: SparkSession, base: str) -> DataFrame:
    """Active, new and lost producers per company and month."""
    return D.producer_churn(clean(spark, base))


def top_companies_by_month(spark: SparkSession, base: str) -> DataFrame:
    """The five largest companies of each month with their shares."""
    return D.top_companies(clean(spark, base), 5)


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """How late delivery records arrive, per company (exact 95th percentile)."""
    return D.late_arrivals(raw(spark, base))


def area_price_spread(spark: SparkSession, base: str) -> DataFrame:
    """Area weighted prices against the national price of each month."""
    return D.price_spread(delivery_monthly_facts(spark, base))


def approx_distinct_producers(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct producers per company and month."""
    return D.approx_distinct_producers(raw(spark, base))


def approx_litres_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile of litres per company."""
    return D.approx_litres_quantiles(raw(spark, base))


def litres_unit_errors(spark: SparkSession, base: str, factor: float = 10.0) -> DataFrame:
    """Usable pickups of more than ``factor`` times their producer's median litres."""
    ensure_checkpoint_dir(spark)
    path = f"{new_work_dir(spark, 'litres_unit_errors')}/pickups"
    columns = ["delivery_id", "producer_id", "company_code", "collected_on", "litres"]
    store.write_table(D.clean_deliveries(raw(spark, base), areas(spark, base), [*columns, "area_code"]).select(*columns), path)
    pickups = spark.read.parquet(path)
    usual = exact_medians(pickups, "producer_id", "litres").withColumnRenamed("median", "usual_litres").where("usual_litres > 0")
    odd = pickups.join(usual, "producer_id").where(F.abs("litres") > factor * F.col("usual_litres"))
    return odd.select(*columns, "usual_litres", (F.col("litres") / F.col("usual_litres")).alias("ratio"))


def producer_reach(spark: SparkSession, base: str, summary_path: str | None = None) -> DataFrame:
    """Approximate number of producers reached in the last 3 and 12 months, per company and for all together.

    Reads only the monthly summaries, which are first made from the deliveries
    unless ``summary_path`` names a table that has them.
    """
    if summary_path is None:
        summary_path = f"{new_work_dir(spark, 'producer_reach')}/summaries"
        renew_producer_summaries(spark, base, summary_path)
    return D.producers_reached(spark.read.parquet(summary_path), (3, 12))


def renew_producer_summaries(spark: SparkSession, base: str, summary_path: str, months: list[dt.date] | None = None) -> None:
    """Write each month's producer summaries; with ``months`` (first days), only theirs are made anew."""
    rows = raw(spark, base)
    if months is not None:
        rows = rows.where(F.trunc("collected_on", "month").isin(months))
    writer = D.producer_summaries(rows).repartition("period").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("period").parquet(summary_path)


def weekly_forecast(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Forecasts of the weeks in the validation files; quarantined lines and company scores are written aside."""
    out_dir = out_dir or new_work_dir(spark, "weekly_forecast")
    store.write_table(WF.forecast_weeks(weekly_file_scan(spark, base, out_dir)), f"{out_dir}/forecasts")
    forecasts = spark.read.parquet(f"{out_dir}/forecasts")
    store.write_table(WF.company_scores(forecasts), f"{out_dir}/scores")
    return forecasts


def weekly_file_scan(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Typed weekly rows; unparsable lines are written to a quarantine table."""
    lines = read_table(spark, base, "weekly_files")
    store.write_table(W.weekly_quarantine(lines), f"{out_dir or new_work_dir(spark, 'weekly_file_scan')}/quarantine")
    return W.weekly_rows(lines)


_LATEST = """
WITH d AS (SELECT DISTINCT * FROM deliveries),
r AS (SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY recorded_at DESC, litres DESC NULLS LAST,
        company_code DESC NULLS LAST, producer_id DESC NULLS LAST, area_code DESC NULLS LAST,
        collected_on DESC NULLS LAST, fat_pct DESC NULLS LAST, price_per_litre DESC NULLS LAST,
        channel DESC NULLS LAST, remark DESC NULLS LAST) AS rn FROM d)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""

_CLEAN = f"""
SELECT l.* FROM ({_LATEST}) l
WHERE l.producer_id IS NOT NULL AND l.litres IS NOT NULL
  AND l.area_code IN (SELECT area_code FROM area_codes)
"""

DELIVERY_VALIDATION_SQL = _CLEAN

LITRES_UNIT_ERRORS_SQL = f"""
WITH c AS ({_CLEAN}), m AS (SELECT producer_id, median(litres) AS usual_litres FROM c GROUP BY producer_id)
SELECT delivery_id, producer_id, company_code, collected_on, litres, usual_litres, litres / usual_litres AS ratio
FROM c JOIN m USING (producer_id) WHERE usual_litres > 0 AND abs(litres) > 10 * usual_litres
"""

WEEKLY_ROLLUP_SQL = f"""
WITH l AS ({_LATEST}),
g AS (SELECT CAST(date_trunc('week', collected_on) AS DATE) AS week, company_code, sum(litres) AS volume,
             min(collected_on) AS first_date, max(collected_on) AS last_date, count(DISTINCT producer_id) AS producers
      FROM l GROUP BY 1, 2)
SELECT g.*, CAST(CASE WHEN g.week IN (SELECT week_start FROM event_weeks WHERE area_code IS NULL AND event_kind = 'strike')
                 THEN 1 ELSE 0 END AS INTEGER) AS event_flag
FROM g
"""

DELIVERY_MONTHLY_FACTS_SQL = f"""
WITH c AS ({_CLEAN})
SELECT c.company_code, c.area_code, a.area_name, CAST(date_trunc('month', c.collected_on) AS DATE) AS period,
       sum(litres) AS volume,
       sum(price_per_litre * litres) FILTER (WHERE price_per_litre IS NOT NULL AND litres > 0)
         / sum(litres) FILTER (WHERE price_per_litre IS NOT NULL AND litres > 0) AS price,
       count(DISTINCT producer_id) AS producers, count(*) AS deliveries
FROM c JOIN area_codes a ON a.area_code = c.area_code
GROUP BY 1, 2, 3, 4
"""

PRODUCER_MONTHLY_SERIES_SQL = f"""
WITH c AS (SELECT *, CAST(date_trunc('month', collected_on) AS DATE) AS period FROM ({_CLEAN})),
pc AS (SELECT producer_id, period, company_code, count(*) AS n FROM c GROUP BY ALL),
top AS (SELECT producer_id, period, company_code FROM (
          SELECT *, row_number() OVER (PARTITION BY producer_id, period ORDER BY n DESC, company_code) AS rn FROM pc)
        WHERE rn = 1)
SELECT c.producer_id, c.period, t.company_code, sum(litres) AS litres, count(*) AS deliveries,
       count(DISTINCT collected_on) AS days
FROM c JOIN top t USING (producer_id, period)
GROUP BY c.producer_id, c.period, t.company_code
"""

EVENT_WEEK_IMPACT_SQL = f"""
WITH l AS ({_LATEST}),
e AS (SELECT DISTINCT week_start, area_code, event_kind FROM event_weeks),
w AS (SELECT e.*, o.k AS wk,
        (SELECT coalesce(sum(litres), 0) FROM l
          WHERE (e.area_code IS NULL OR l.area_code = e.area_code)
            AND l.collected_on BETWEEN e.week_start + CAST(7 * o.k AS INTEGER) AND e.week_start + CAST(7 * o.k + 6 AS INTEGER)) AS v
      FROM e, range(-4, 1) o(k))
SELECT week_start, area_code, event_kind,
       max(v) FILTER (WHERE wk = 0) AS event_volume,
       avg(v) FILTER (WHERE wk < 0) AS baseline,
       max(v) FILTER (WHERE wk = 0) / nullif(avg(v) FILTER (WHERE wk < 0), 0) AS ratio
FROM w GROUP BY 1, 2, 3
"""

PRODUCER_CHURN_SQL = f"""
WITH a AS (SELECT DISTINCT company_code, producer_id, CAST(date_trunc('month', collected_on) AS DATE) AS period FROM ({_CLEAN})),
m AS (SELECT company_code, period, count(*) AS active,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.company_code = a.company_code
                                                  AND b.producer_id = a.producer_id AND b.period < a.period)) AS new
      FROM a GROUP BY 1, 2)
SELECT m.company_code, m.period, m.active, m.new,
       (SELECT count(*) FROM a p WHERE p.company_code = m.company_code AND p.period = m.period - INTERVAL 1 MONTH
          AND NOT EXISTS (SELECT 1 FROM a q WHERE q.company_code = p.company_code AND q.producer_id = p.producer_id
                          AND q.period = m.period)) AS lost
FROM m
"""

TOP_COMPANIES_BY_MONTH_SQL = f"""
WITH v AS (SELECT CAST(date_trunc('month', collected_on) AS DATE) AS period, company_code, sum(litres) AS volume
           FROM ({_CLEAN}) GROUP BY 1, 2),
r AS (SELECT *, volume / sum(volume) OVER (PARTITION BY period) AS share,
             row_number() OVER (PARTITION BY period ORDER BY volume DESC, company_code) AS rank FROM v)
SELECT period, CAST(rank AS INTEGER) AS rank, company_code, volume, share FROM r WHERE rank <= 5
"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT company_code, (epoch_us(recorded_at) - epoch_us(CAST(collected_on AS TIMESTAMP))) / 3.6e9 AS delay
           FROM deliveries)
SELECT company_code, count(*) AS rows, count(*) FILTER (WHERE delay > 48) AS late,
       (count(*) FILTER (WHERE delay > 48)) / count(*) AS late_share,
       max(delay) / 24 AS max_delay_days, quantile_cont(delay, 0.95) AS p95_delay_hours
FROM d GROUP BY company_code
"""

AREA_PRICE_SPREAD_SQL = f"""
WITH f AS ({DELIVERY_MONTHLY_FACTS_SQL}),
ok AS (SELECT * FROM f WHERE price IS NOT NULL AND volume > 0),
a AS (SELECT area_code, period, sum(price * volume) / sum(volume) AS area_price FROM ok GROUP BY 1, 2),
n AS (SELECT period, sum(price * volume) / sum(volume) AS national_price FROM ok GROUP BY 1)
SELECT a.area_code, a.period, a.area_price, n.national_price, a.area_price / n.national_price - 1 AS spread
FROM a JOIN n USING (period)
"""

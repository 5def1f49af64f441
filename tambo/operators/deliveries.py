"""Delivery records: deduplication, quarantine and the rollups built on them.

Raw deliveries arrive with exact re-sent copies and with revisions (same id,
later ``recorded_at``, other litres). Every job here first keeps one record per
delivery id. That step is an aggregation, not a window: partial aggregation
collapses copies map-side, so even an id repeated millions of times never lands
whole in one task. Company ``HQ``-style hot keys are likewise absorbed by
partial aggregation in every rollup below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tambo.functions.columns import month_start, week_monday
from tambo.functions.quantiles import exact_percentiles
from tambo.sources.tables import DELIVERY_COLUMNS

REASONS = ("null_producer", "null_litres", "unknown_area")
# Columns the rollups need; the dedup carries only these through its shuffle
# (the free-text remark can be hundreds of words long).
ROLLUP_COLUMNS = ["delivery_id", "company_code", "producer_id", "area_code", "collected_on", "recorded_at", "litres", "price_per_litre"]


def latest_records(deliveries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per delivery id: the latest ``recorded_at``, then the largest litres.

    ``max`` over a struct compares field by field with nulls lowest, so a null
    litres value loses a tie; exact copies are the same struct. Remaining ties
    are broken by the other carried columns. ``columns`` limits what is
    carried (default: all).
    """
    columns = columns or DELIVERY_COLUMNS
    rest = [c for c in columns if c not in ("delivery_id", "recorded_at", "litres")]
    best = F.max(F.struct("recorded_at", "litres", *rest)).alias("_r")
    return deliveries.groupBy("delivery_id").agg(best).select("delivery_id", "_r.*").select(*columns)


def first_records(deliveries: DataFrame) -> DataFrame:
    """One row per delivery id: the earliest ``recorded_at`` (later revisions ignored)."""
    rest = [c for c in DELIVERY_COLUMNS if c not in ("delivery_id", "recorded_at")]
    first = F.min(F.struct("recorded_at", *rest)).alias("_r")
    return deliveries.groupBy("delivery_id").agg(first).select("delivery_id", "_r.*").select(*DELIVERY_COLUMNS)


def known_areas(area_codes: DataFrame) -> DataFrame:
    """Area codes of the crosswalk, flagged."""
    return area_codes.select("area_code").distinct().withColumn("_known", F.lit(True))


def with_reason(records: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Attach the quarantine reason (null when the record is usable)."""
    cols = records.columns
    df = records.join(known_areas(area_codes), "area_code", "left")
    reason = (
        F.when(F.col("producer_id").isNull(), "null_producer")
        .when(F.col("litres").isNull(), "null_litres")
        .when(F.col("area_code").isNull() | F.col("_known").isNull(), "unknown_area")
    )
    return df.withColumn("reason", reason).select(*cols, "reason")


def clean_deliveries(deliveries: DataFrame, area_codes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest revision of each delivery, minus quarantined records."""
    columns = columns or DELIVERY_COLUMNS
    return with_reason(latest_records(deliveries, columns), area_codes).where(F.col("reason").isNull()).select(*columns)


def validated(deliveries: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Latest record per id with its quarantine reason and copy/revision counts.

    Exact copies collapse first (a partial aggregate on all columns), then one
    aggregate per id picks the latest record and counts the rows (``_rows``)
    and distinct records (``_records``) behind it, so the counts need no
    second pass over the raw table.
    """
    distinct = deliveries.groupBy(*DELIVERY_COLUMNS).agg(F.count("*").alias("_copies"))
    rest = [c for c in DELIVERY_COLUMNS if c not in ("delivery_id", "recorded_at", "litres")]
    per_id = distinct.groupBy("delivery_id").agg(
        F.max(F.struct("recorded_at", "litres", *rest)).alias("_r"),
        F.sum("_copies").alias("_rows"),
        F.count("*").alias("_records"),
    ).select("delivery_id", "_r.*", "_rows", "_records")
    flagged = with_reason(per_id.select(*DELIVERY_COLUMNS, "_rows", "_records"), area_codes)
    return flagged


def validation_counts(flagged: DataFrame) -> dict[str, int]:
    """Rows, exact copies, revisions and quarantined records, in one aggregate."""
    r = flagged.agg(
        F.sum("_rows").alias("rows"), F.sum("_records").alias("records"), F.count("*").alias("ids"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
    ).first()
    rows, records, ids = (r["rows"] or 0), (r["records"] or 0), r["ids"]
    return {"rows": rows, "copies": rows - records, "revisions": records - ids, "quarantined": r["quarantined"]}


def weekly_rollup(records: DataFrame, event_weeks: DataFrame) -> DataFrame:
    """Per company and Monday week: litres, first and last date, producers, strike flag."""
    rows = records.withColumn("week", week_monday("collected_on"))
    agg = rows.groupBy("week", "company_code").agg(
        F.sum("litres").alias("volume"),
        F.min("collected_on").alias("first_date"),
        F.max("collected_on").alias("last_date"),
        F.countDistinct("producer_id").alias("producers"),
    )
    strikes = (
        event_weeks.where(F.col("area_code").isNull() & (F.col("event_kind") == "strike"))
        .select(F.col("week_start").alias("week")).distinct().withColumn("_strike", F.lit(1))
    )
    return agg.join(strikes, "week", "left").select(
        "week", "company_code", "volume", "first_date", "last_date", "producers",
        F.coalesce("_strike", F.lit(0)).cast("int").alias("event_flag"),
    )


def monthly_facts(clean: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Company-by-area monthly facts: litres, weighted price, producers, deliveries."""
    rows = clean.withColumn("period", month_start("collected_on"))
    priced = F.col("price_per_litre").isNotNull() & (F.col("litres") > 0)
    agg = rows.groupBy("company_code", "area_code", "period").agg(
        F.sum("litres").alias("volume"),
        F.sum(F.when(priced, F.col("price_per_litre") * F.col("litres"))).alias("_pv"),
        F.sum(F.when(priced, F.col("litres"))).alias("_w"),
        F.countDistinct("producer_id").alias("producers"),
        F.count("*").alias("deliveries"),
    )
    names = area_codes.select("area_code", "area_name")
    return agg.join(names, "area_code").select(
        "company_code", "area_code", "area_name", "period", "volume",
        F.try_divide(F.col("_pv"), F.col("_w")).alias("price"), "producers", "deliveries",
    )


def producer_series(clean: DataFrame) -> DataFrame:
    """Monthly litres, deliveries and delivery days per producer.

    The producer's company is the one with most rows that month (ties: the
    smallest code). Days are gathered per company first; a month has at most
    31 of them, so the sets stay small whatever the volume.
    """
    rows = clean.withColumn("period", month_start("collected_on"))
    per_company = rows.groupBy("producer_id", "period", "company_code").agg(
        F.sum("litres").alias("_l"), F.count("*").alias("_n"), F.collect_set("collected_on").alias("_days")
    )
    pick = F.min(F.struct((-F.col("_n")).alias("k"), F.col("company_code").alias("c")))
    return per_company.groupBy("producer_id", "period").agg(
        pick["c"].alias("company_code"),
        F.sum("_l").alias("litres"),
        F.sum("_n").alias("deliveries"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_days")))).cast("bigint").alias("days"),
    )


def event_impact(records: DataFrame, event_weeks: DataFrame, weeks_before: int = 4) -> DataFrame:
    """Volume in each disruption week against the mean of the weeks before it.

    Deliveries are first reduced to litres per area and day (a small table);
    each event then looks up its 7-day windows, in its area or nationally.
    """
    daily = records.groupBy("area_code", "collected_on").agg(F.sum("litres").alias("_v"))
    national = daily.groupBy("collected_on").agg(F.sum("_v").alias("_v"))
    events = event_weeks.select("week_start", "area_code", "event_kind").distinct()
    days = events.select(
        "*", F.explode(F.sequence(F.lit(-weeks_before), F.lit(0))).alias("offset")
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_d")).withColumn(
        "collected_on", F.date_add(F.date_add("week_start", F.col("offset") * 7), F.col("_d"))
    )
    local = days.where(F.col("area_code").isNotNull()).join(daily, ["area_code", "collected_on"], "left")
    whole = days.where(F.col("area_code").isNull()).join(national, ["collected_on"], "left")
    cols = ["week_start", "area_code", "event_kind", "offset", "_v"]
    weekly = local.select(*cols).unionByName(whole.select(*cols)).groupBy(
        "week_start", "area_code", "event_kind", "offset"
    ).agg(F.coalesce(F.sum("_v"), F.lit(0.0)).alias("_w"))
    out = weekly.groupBy("week_start", "area_code", "event_kind").agg(
        F.max(F.when(F.col("offset") == 0, F.col("_w"))).alias("event_volume"),
        F.avg(F.when(F.col("offset") < 0, F.col("_w"))).alias("baseline"),
    )
    return out.withColumn("ratio", F.try_divide(F.col("event_volume"), F.col("baseline")))


def producer_churn(clean: DataFrame) -> DataFrame:
    """Active, new and lost producers per company and month."""
    act = clean.select("company_code", "producer_id", month_start("collected_on").alias("period")).distinct()
    w = Window.partitionBy("company_code", "producer_id").orderBy("period")
    act = act.withColumn("_prev", F.lag("period").over(w)).withColumn("_next", F.lead("period").over(w))
    counts = act.groupBy("company_code", "period").agg(
        F.count("*").alias("active"), F.count_if(F.col("_prev").isNull()).alias("new")
    )
    gone = act.where(F.col("_next").isNull() | (F.col("_next") != F.add_months("period", 1)))
    lost = gone.groupBy("company_code", F.add_months("period", 1).alias("period")).agg(F.count("*").alias("lost"))
    return counts.join(lost, ["company_code", "period"], "left").select(
        "company_code", "period", "active", F.col("new").cast("bigint").alias("new"),
        F.coalesce("lost", F.lit(0)).cast("bigint").alias("lost"),
    )


def top_companies(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest companies of each month and their share of its volume."""
    per = clean.groupBy(month_start("collected_on").alias("period"), "company_code").agg(F.sum("litres").alias("volume"))
    month = Window.partitionBy("period")
    ranked = per.select(
        "*",
        F.try_divide(F.col("volume"), F.sum("volume").over(month)).alias("share"),
        F.row_number().over(month.orderBy(F.col("volume").desc(), F.col("company_code"))).alias("rank"),
    )
    return ranked.where(F.col("rank") <= k).select("period", F.col("rank").cast("int"), "company_code", "volume", "share")


def delay_hours() -> F.Column:
    """Hours from the start of the collection day to the arrival of the record."""
    start = F.col("collected_on").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", start, F.col("recorded_at")) / F.lit(3.6e9)


def late_arrivals(deliveries: DataFrame, late_hours: float = 48.0, q: float = 0.95) -> DataFrame:
    """Per company: rows, late rows, late share, longest delay and the p95 delay."""
    rows = deliveries.select("company_code", delay_hours().alias("delay"))
    stats = rows.groupBy("company_code").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("delay") > late_hours).alias("late"),
        (F.max("delay") / 24).alias("max_delay_days"),
    )
    p95 = exact_percentiles(rows, ["company_code"], "delay", {"p95_delay_hours": q})
    return stats.join(p95, "company_code", "left").select(
        "company_code", "rows", F.col("late").cast("bigint").alias("late"),
        (F.col("late") / F.col("rows")).alias("late_share"), "max_delay_days", "p95_delay_hours",
    )


def price_spread(facts: DataFrame) -> DataFrame:
    """Area weighted price against the national weighted price of the month."""
    ok = facts.where(F.col("price").isNotNull() & (F.col("volume") > 0))
    area = ok.groupBy("area_code", "period").agg(
        (F.sum(F.col("price") * F.col("volume")) / F.sum("volume")).alias("area_price")
    )
    nation = ok.groupBy("period").agg((F.sum(F.col("price") * F.col("volume")) / F.sum("volume")).alias("national_price"))
    return area.join(nation, "period").select(
        "area_code", "period", "area_price", "national_price",
        (F.try_divide(F.col("area_price"), F.col("national_price")) - 1).alias("spread"),
    )


def approx_distinct_producers(deliveries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct producers per company and month."""
    return deliveries.groupBy("company_code", month_start("collected_on").alias("period")).agg(
        F.approx_count_distinct("producer_id", rsd).cast("double").alias("producers")
    )


def approx_litres_quantiles(deliveries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile of litres per company."""
    q = F.percentile_approx("litres", [0.5, 0.9, 0.99], accuracy)
    return (
        deliveries.where(F.col("litres").isNotNull())
        .groupBy("company_code").agg(F.count("*").alias("n"), q.alias("_q"))
        .select("company_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def producer_summaries(deliveries: DataFrame) -> DataFrame:
    """A mergeable distinct-count sketch of the producers of every company and month (about 1.6% standard error)."""
    month = F.trunc("collected_on", "month").alias("period")
    return deliveries.groupBy("company_code", month).agg(F.hll_sketch_agg("producer_id", F.lit(12)).alias("producers"))


def producers_reached(summaries: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Distinct producers in the ``months`` up to each month, from the monthly summaries alone.

    Rows with a null company stand for all companies together. A company's rows
    run from its first month to the last month of any.
    """
    together = summaries.groupBy("period").agg(F.hll_union_agg("producers").alias("producers"))
    each = summaries.unionByName(together.withColumn("company_code", F.lit(None).cast("string")))
    last = summaries.select(F.max("period")).scalar()
    ahead = F.explode(F.array(*[F.struct(F.lit(m).alias("months"), F.sequence(F.lit(0), F.lit(m - 1)).alias("later")) for m in spans])).alias("span")
    counted = each.select("company_code", "period", "producers", ahead).select("company_code", "producers", "span.months", "period", F.explode("span.later").alias("k"))
    counted = counted.select("company_code", "months", F.add_months("period", F.col("k")).alias("period"), "producers").where(F.col("period") <= last)
    found = counted.groupBy("company_code", "period", "months").agg(F.hll_sketch_estimate(F.hll_union_agg("producers")).cast("double").alias("producers"))
    calendar = each.groupBy("company_code").agg(F.min("period").alias("first"))
    calendar = calendar.select("company_code", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("period"))
    calendar = calendar.select("*", F.explode(F.array(*map(F.lit, spans))).alias("months"))
    same = [calendar[c].eqNullSafe(found[c]) for c in ("company_code", "period", "months")]
    return calendar.join(found, same, "left").select(
        calendar["company_code"], calendar["period"], calendar["months"], F.coalesce(found["producers"], F.lit(0.0)).alias("producers")
    )

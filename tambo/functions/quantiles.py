"""Exact per-group percentiles without gathering a group into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so one large company would fill one executor. Here the
values are sorted globally instead: range partitioning splits even the largest
group across many tasks, each row learns its rank from per-partition counts,
and only the two rows around each requested rank are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tambo.session import ensure_checkpoint_dir


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """Per group, each ``probs`` quantile by linear interpolation between closest ranks.

    For ``n`` non-null values sorted ascending, quantile ``q`` sits at 0-based
    position ``h = (n - 1) q``; the result is ``v[floor(h)] + (h - floor(h)) *
    (v[floor(h) + 1] - v[floor(h)])``. Returns ``keys`` plus one column per
    entry of ``probs``.
    """
    keys = list(keys)
    ensure_checkpoint_dir(df.sparkSession)
    d = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # The sorted copy is written once so that partition ids and row ids seen by
    # the count pass and the rank pass are the same.
    s = (
        d.orderBy(*keys, "_v")
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_id"))
        .checkpoint(eager=True)
    )
    blocks = s.groupBy(*keys, "_pid").agg(F.count("*").alias("_cnt"), F.min("_id").alias("_first"))
    w = Window.partitionBy(*keys).orderBy("_pid")
    blocks = blocks.select(
        *keys, "_pid", "_first",
        F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias("_n"),
    )
    ranked = s.join(blocks, [*keys, "_pid"]).select(*keys, "_v", "_n", (F.col("_before") + F.col("_id") - F.col("_first")).alias("_rank"))
    conds, aggs, outs = [], [], []
    for i, (name, q) in enumerate(probs.items()):
        h = (F.col("_n") - 1) * F.lit(float(q))
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("_n") - 1)
        conds += [F.col("_rank") == lo, F.col("_rank") == hi]
        aggs += [
            F.max(F.when(F.col("_rank") == lo, F.col("_v"))).alias(f"_lo{i}"),
            F.max(F.when(F.col("_rank") == hi, F.col("_v"))).alias(f"_hi{i}"),
            F.max(h - lo).alias(f"_f{i}"),
        ]
        outs.append((F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(name))
    keep = conds[0]
    for c in conds[1:]:
        keep = keep | c
    return ranked.where(keep).groupBy(*keys).agg(*aggs).select(*keys, *outs)


def exact_medians(df: DataFrame, key: str, value: str, few: int = 10_000, buckets: int = 1024) -> DataFrame:
    """Exact median per ``key`` for any number of keys, by narrowing the range that holds it.

    A key with up to ``few`` values is solved from its sorted values. For a
    larger one its range is cut into ``buckets``, whose counts (combined before
    the shuffle) tell which bucket holds the middle; only that one is cut again.
    No task ever holds more than ``few`` values of a key. Nulls don't count; of
    an even number of values the mean of the two middle ones is taken. ``df`` is
    read once a round, so pass a stored table.
    """
    rows = df.select(key, F.col(value).cast("double").alias("_v")).where("_v is not null and not isnan(_v)")
    open_ = rows.groupBy(key).agg(
        F.count("*").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count("*").alias("_inside"),
        F.lit(0).cast("long").alias("_below"), F.lit(None).cast("double").alias("_next"),
    )
    middle, solved = F.floor((F.col("_n") - 1) / 2) - F.col("_below"), []
    small = (F.col("_inside") <= few) | (F.col("_lo") == F.col("_hi"))
    while True:
        open_ = open_.checkpoint()
        solved.append(open_.where(small))
        open_ = open_.where(~small)
        if open_.isEmpty():
            break
        inside = rows.join(open_, key).where("_v between _lo and _hi")
        width = F.col("_hi") / buckets - F.col("_lo") / buckets
        inside = inside.withColumn("_b", F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(buckets - 1)))
        cut = inside.groupBy(key, "_b").agg(
            F.count("*").alias("_c"), F.min("_v").alias("_from"), F.max("_v").alias("_to"), *[F.first(c).alias(c) for c in ("_n", "_below", "_next")]
        )
        order = Window.partitionBy(key).orderBy("_b")  # at most one row for each bucket
        cut = cut.withColumns({"_before": F.sum("_c").over(order) - F.col("_c"), "_after": F.coalesce(F.lead("_from").over(order), "_next")})
        cut = cut.where((middle >= F.col("_before")) & (middle < F.col("_before") + F.col("_c")))
        open_ = cut.select(
            key, "_n", F.col("_from").alias("_lo"), F.col("_to").alias("_hi"), F.col("_c").alias("_inside"),
            (F.col("_below") + F.col("_before")).alias("_below"), F.col("_after").alias("_next"),
        )
    found = solved[0]
    for more in solved[1:]:
        found = found.unionByName(more)
    several = found.where("_lo < _hi")
    values = rows.join(several, key).where("_v between _lo and _hi").groupBy(key).agg(F.sort_array(F.collect_list("_v")).alias("_values"))
    found = found.join(values, key, "left")
    at = lambda place: F.when(place >= F.col("_inside"), F.col("_next")).when(F.col("_values").isNull(), F.col("_lo")).otherwise(F.get("_values", place))
    upper = F.floor(F.col("_n") / 2) - F.col("_below")
    return found.select(key, ((at(middle) + at(upper)) / 2).alias("median"))

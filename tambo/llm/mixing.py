"""Mixing sources to target weights by Poisson replication.

Every source gets a repetition rate: its target share of the text over its
present share. Each document draws its number of copies from the Poisson
distribution with that mean, by inverting the distribution at a number hashed
from its id and the seed, so a rerun or a recomputed task draws the same. The
copies are then shuffled over all partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tambo.llm.store import stored

#: Largest mean that is inverted at once; a larger rate is a sum of several draws.
LARGEST_MEAN = 16.0
#: More copies than this have a chance below 1e-40 at the largest mean.
LARGEST_COUNT = 100


def poisson_distribution(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, up to where it reaches 1."""
    start = F.exp(-mean)
    state = F.struct(start.alias("p"), start.alias("sum"), F.array(start).alias("all"))

    def step(s: Column, k: Column) -> Column:
        p = s["p"] * mean / k
        total = s["sum"] + p
        return F.struct(p.alias("p"), total.alias("sum"), F.concat(s["all"], F.array(total)).alias("all"))

    every = F.aggregate(F.sequence(F.lit(1), F.lit(LARGEST_COUNT)), state, step, lambda s: s["all"])
    return F.filter(every, lambda x: x < 1 - 2.0**-52)


def source_rates(docs: DataFrame, source: str, text: str, weights: Mapping[str, float] | None, size: float) -> DataFrame:
    """Mean number of copies for the documents of each source."""
    volumes = docs.groupBy(F.col(source).alias("_source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0))).cast("double").alias("_volume")
    )
    weight = F.lit(1.0)
    if weights is not None:
        pairs = [F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))]
        weight = F.coalesce(F.get(F.array(F.create_map(*pairs)[F.col("_source")]), F.lit(0)), F.lit(0.0)) if pairs else weight
    volumes = stored(volumes.withColumn("_weight", weight), "source-volumes")
    sums = volumes.where("_volume > 0").agg(F.sum("_volume").alias("all"), F.sum("_weight").alias("weights")).first()
    if not sums["weights"]:
        return volumes.select("_source", F.lit(0.0).alias("_rate"))
    rate = F.col("_weight") / sums["weights"] * size * sums["all"] / F.col("_volume")
    return volumes.select("_source", F.when(F.col("_volume") > 0, rate).otherwise(0.0).alias("_rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    size: float = 1.0,
    seed: int = 17,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    copy_column: str | None = "copy",
) -> DataFrame:
    """A shuffled corpus whose text comes from the sources in proportion to ``weights``.

    ``weights`` maps sources to shares of the text (any scale; sources that it
    leaves out get none); without it all sources, the null source included, get
    equal shares. ``size`` is the expected volume of the result over that of the
    input. Returns the input's columns and ``copy_column``, the number of the
    copy from 1 (it replaces an input column of that name; None leaves it out).
    A document without an id draws by its text; repeated rows draw alike. A
    source without any text has nothing to repeat and gives no rows.
    """
    rates = source_rates(docs, source_column, text_column, weights, size)
    draws = F.greatest(F.ceil(F.col("_rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    rates = rates.select("_source", draws.alias("_draws"), poisson_distribution(F.col("_rate") / draws).alias("_below"))
    key = F.coalesce(docs[id_column].cast("string"), F.xxhash64(docs[text_column]).cast("string"))
    kept = [c for c in docs.columns if c != copy_column]
    packed = docs.select(F.struct(*[docs[c] for c in kept]).alias("_row"), key.alias("_key"), docs[source_column].alias("_from"))
    joined = packed.join(rates, F.col("_from").eqNullSafe(F.col("_source")))

    def draw(j: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_key"), j), 11) * F.lit(2.0**-53)
        return F.size(F.filter("_below", lambda below: below <= uniform))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), lambda n, j: n + draw(j))
    counted = joined.withColumn("_copies", copies).where("_copies > 0")
    repeated = counted.select("_row", "_key", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    place = F.xxhash64(F.lit(seed + 1), F.col("_key"), F.col("_copy"))
    shuffled = repeated.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place")
    return shuffled.select(*[F.col("_row")[c].alias(c) for c in kept], *([F.col("_copy").alias(copy_column)] if copy_column else []))

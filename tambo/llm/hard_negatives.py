"""Hard negatives for contrastive training, found by the threshold algorithm.

For an anchor and each of its positives (the nearest rows of its label), the
negatives wanted are the nearest rows of other labels that are almost as near
as the positive, but not nearer. Candidates lie in blocks, each with one list
per dimension, sorted by that component. A search walks all lists at once, from
the end that the sign of the anchor's component favours, and computes the score
of every row it meets. What the lists' current places would score together is a
threshold that no row further on can exceed, so the walk ends once the
threshold is below the last place of every window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tambo.llm.store import stored

#: Candidates of a block and anchors of a group, about; anchors whose best rows a task remembers.
BLOCK, GROUP, REMEMBERED = 4096, 512, 50_000
#: Places of every list that the first step of a walk reads; each further step reads twice as many.
FIRST_STEP = 64


@dataclass
class Block:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    order: np.ndarray  #: a list for each dimension: the rows by falling component


@dataclass
class Range:
    """The best ``k`` rows with scores from ``low`` to ``high`` met so far, best first."""

    low: float
    high: float
    k: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores <= self.high) & (scores >= self.last())
        if inside.any():
            scores, ids = np.append(self.scores, scores[inside]), np.append(self.ids, ids[inside])
            best = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[best], ids[best]

    def last(self) -> float:
        """What a row must score at least to come in."""
        return self.scores[-1] if len(self.scores) == self.k else self.low


def walk(block: Block, anchor: np.ndarray, wanted: np.ndarray, ranges: list[Range]) -> int:
    """Fill ``ranges`` from the ``wanted`` rows of a block; returns how many rows were scored."""
    up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
    met, n, depth, step = ~wanted, len(wanted), 0, FIRST_STEP
    while depth < n:
        end = min(n, depth + step)
        now = np.zeros(n, bool)
        now[block.order[up, depth:end]] = True
        now[block.order[down, n - end : n - depth]] = True
        new = np.flatnonzero(now & ~met) if len(up) + len(down) else np.flatnonzero(~met)
        met[new] = True
        scores = block.vectors[new] @ anchor
        for r in ranges:
            r.add(scores, block.ids[new])
        threshold = anchor[up] @ block.vectors[block.order[up, end - 1], up] + anchor[down] @ block.vectors[block.order[down, n - end], down]
        if met.all() or all(threshold < r.last() for r in ranges):
            break
        depth, step = end, 2 * step
    return int((met & wanted).sum())


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    k: int = 5,
    positives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """The ``k`` hardest negatives for every anchor and each of its nearest ``positives``.

    Components x count as floor(``scale`` * x), and a score is the inner product
    with the anchor. A negative has another label and scores between
    ``least_percent`` percent of the positive's score and all of it. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; equal scores rank by id.

    Rows without an id, label or vector, with an empty vector or with a null or
    non-finite component take no part; vectors of different length do not meet.
    Of rows that share an id, the one with the smallest label and vector counts.
    An anchor without positives or negatives gives no row.
    """
    entries = F.col(vector_column).cast("array<double>")
    finite = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & (F.size(entries) > 0) & F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    whole = F.transform(entries, lambda x: F.floor(x * scale).cast("double"))
    row = F.struct(F.col(label_column).alias("label"), whole.alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = usable.groupBy(F.col(id_column).cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")
    rows = stored(rows.withColumn("d", F.size("v")), "vectors")
    label_type = rows.schema["label"].dataType.simpleString()

    # Small labels share a block, large ones have several; a block's upper half tells which labels it can hold.
    sizes = rows.groupBy("d", "label").agg(F.count("*").alias("n"), F.count_if("anchor").alias("anchors"))
    totals = sizes.groupBy("d").agg(F.sum("n").alias("total"))
    sizes = stored(sizes.join(totals, "d"), "label-sizes")
    shelf = F.pmod(F.xxhash64("label"), F.ceil(F.col("total") / BLOCK))
    dealt = rows.join(sizes, ["d", "label"]).withColumn("shelf", shelf)
    blocks = dealt.withColumn("block", F.shiftleft("shelf", 32) + F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK)))

    def sort(key: tuple, table: pa.Table) -> pa.Table:
        x = np.asarray(table["v"].combine_chunks().flatten()).reshape(table.num_rows, -1)
        order = np.argsort(-x.T, axis=1, kind="stable").astype(np.int32)
        names, kinds = ["d", "block", "id", "label", "vectors", "order"], [pa.int32(), pa.int64(), pa.list_(pa.int64()), None, None, None]
        ids, labels = (table[c].combine_chunks().to_numpy(zero_copy_only=False) for c in ("id", "label"))
        values = [key[0].as_py(), key[1].as_py(), ids, labels, x.ravel(), order.ravel()]
        return pa.table([pa.array([v], k) for v, k in zip(values, kinds)], names)

    shape = f"d int, block long, id array<long>, label array<{label_type}>, vectors array<double>, order array<int>"
    lists = stored(blocks.select("id", "label", "v", "d", "block").groupBy("d", "block").applyInArrow(sort, shape), "sorted-lists")
    places = lists.groupBy("d").agg(F.collect_list("block").alias("blocks"))  # one number for every 4,096 vectors or so

    def searched(anchors: DataFrame, same: bool, keep: int) -> DataFrame:
        """Best rows of every range of every anchor, over the blocks that can hold them."""
        group = F.pmod(F.xxhash64("id"), F.ceil(F.col("anchors") / GROUP))
        asked = anchors.groupBy("d", "shelf", "label", group.alias("group")).agg(F.collect_list(F.struct("id", "v", "ranges")).alias("asked"))
        visited = F.filter("blocks", lambda b: F.shiftright(b, 32) == F.col("shelf")) if same else F.col("blocks")
        asked = asked.join(places, "d").select("d", F.explode(visited).alias("block"), F.col("label").alias("own"), "asked")
        met = lists.join(asked, ["d", "block"]).select("id", "label", "vectors", "order", "own", "asked")

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: dict[int, list[Range]] = {}

            def found() -> pa.RecordBatch:
                out = [(a, p, r.high, i, s) for a, ranges in best.items() for p, r in ranges for i, s in zip(r.ids, r.scores)]
                columns = list(zip(*out)) if out else [()] * 5
                if same:
                    columns[2] = [None] * len(out)
                best.clear()
                return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "range", "high", "id", "score"])

            for batch in batches:
                for i in range(batch.num_rows):
                    ids, labels, flat, order = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in range(4))
                    block = Block(ids, labels, flat.reshape(len(ids), -1), order.reshape(-1, len(ids)))
                    alike = labels == batch.column(4)[i].as_py()
                    for asked in batch.column(5)[i].as_py():
                        wanted = (alike if same else ~alike) & (ids != asked["id"])
                        if asked["id"] not in best:
                            limits = [(r["id"], Range(r["low"], r["high"], keep)) for r in asked["ranges"] or []]
                            best[asked["id"]] = limits or [(0, Range(-np.inf, np.inf, keep))]
                        if wanted.any():
                            walk(block, np.array(asked["v"]), wanted, [r for _, r in best[asked["id"]]])
                    if len(best) > REMEMBERED:
                        yield found()
            yield found()

        return met.mapInArrow(find, "anchor long, range long, high long, id long, score long")

    anchors = dealt.where("anchor")
    range_type = "array<struct<id:long,low:double,high:double>>"
    near = searched(anchors.withColumn("ranges", F.lit(None).cast(range_type)), True, positives)
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    near = near.withColumn("place", place).where(F.col("place") <= positives)
    limits = F.struct("id", (F.col("score") * least_percent / 100).alias("low"), F.col("score").cast("double").alias("high"))
    ranges = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(limits).alias("ranges"))
    far = searched(stored(anchors.join(ranges, "id"), "positives"), False, k)
    place = F.row_number().over(Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id"))
    far = far.withColumn("rank", place).where(F.col("rank") <= k)
    names = {"anchor": "anchor_id", "range": "positive_id", "rank": "rank", "id": "negative_id", "high": "positive_score", "score": "negative_score"}
    return far.select(*[F.col(old).alias(new) for old, new in names.items()])

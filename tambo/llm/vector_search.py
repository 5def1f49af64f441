"""Exact search for the highest inner products with M-trees.

Vectors that lie near each other are dealt into blocks of bounded size and each
block becomes an M-tree: pages of entries, every entry of an inner page with a
routing vector, the radius that covers what lies below it and its distance to
the page's own routing vector. One more coordinate gives all vectors of a tree
the same norm, which makes the highest inner product the smallest distance.

A group of queries searches a tree together and opens the page that is most
promising for any of them first. Stored distances and the triangle inequality
rule out entries before any distance to them is computed. A leaf is scored for
all queries that still need it in one product. Within a task each query takes
its best so far from tree to tree, so that later trees are ruled out sooner.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tambo.llm.store import stored

#: Entries of a page, vectors of a tree at most (about), queries that are searched for together.
PAGE, TREE, QUERIES = 256, 16_384, 2_048
#: Vectors around which the others are gathered, at most; groups of queries whose best a task remembers.
PIVOTS, REMEMBERED = 256, 100


@dataclass
class Page:
    """``near``: distance of each entry to this page's routing vector; leaves have ids instead of children."""

    vectors: np.ndarray
    near: np.ndarray
    radius: np.ndarray | None
    children: list["Page"] | None
    ids: np.ndarray | None


def distances(vectors: np.ndarray, one: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - one) ** 2).sum(1))


def grow(vectors: np.ndarray, ids: np.ndarray, centre: np.ndarray) -> Page:
    """A page over these vectors, below the routing vector ``centre``."""
    near = distances(vectors, centre)
    if len(vectors) <= PAGE:
        return Page(vectors, near, None, None, ids)
    spread = np.argsort(near, kind="stable")[np.linspace(0, len(near) - 1, min(32, -(-len(near) // (PAGE // 2)))).astype(int)]
    routes = np.unique(vectors[spread], axis=0)
    to_route = (vectors**2).sum(1)[:, None] - 2 * vectors @ routes.T + (routes**2).sum(1)
    member = to_route.argmin(1)
    if len(routes) < 2 or np.bincount(member).max() > 0.9 * len(vectors):  # equal vectors: split them evenly
        routes = np.repeat(vectors[:1], -(-len(vectors) // PAGE), axis=0)
        member = np.arange(len(vectors)) % len(routes)
    parts = [(routes[r], np.flatnonzero(member == r)) for r in range(len(routes))]
    parts = [(route, rows) for route, rows in parts if len(rows)]
    routes = np.array([route for route, _ in parts])
    radius = np.array([distances(vectors[rows], route).max() for route, rows in parts])
    children = [grow(vectors[rows], ids[rows], route) for route, rows in parts]
    return Page(routes, distances(routes, centre), radius, children, None)


def plant(vectors: np.ndarray, ids: np.ndarray) -> tuple[float, np.ndarray, Page]:
    """A tree: the common squared norm, the root's routing vector and the root."""
    squares = (vectors**2).sum(1)
    even = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
    return squares.max(), even[0], grow(even, ids, even[0])


@dataclass
class Best:
    """The ``k`` best rows of every query so far, best first; free places score minus infinity."""

    scores: np.ndarray
    ids: np.ndarray

    def add(self, asked: np.ndarray, scores: np.ndarray, ids: np.ndarray, own: np.ndarray) -> None:
        """Take in a row of ``scores`` for each query in ``asked``, but not a query's ``own`` id."""
        k = self.scores.shape[1]
        row, column = np.nonzero(scores >= self.scores[asked, -1:])
        other = ids[column] != own[asked[row]]
        row, column = row[other], column[other]
        touched = np.unique(row)
        query = np.concatenate([asked[row], np.repeat(asked[touched], k)])
        score = np.concatenate([scores[row, column], self.scores[asked[touched]].ravel()])
        found = np.concatenate([ids[column], self.ids[asked[touched]].ravel()])
        order = np.lexsort((found, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, place = order[place < k], query[place < k], place[place < k]
        self.scores[query, place], self.ids[query, place] = score[order], found[order]


def search(tree: tuple[float, np.ndarray, Page], queries: np.ndarray, own: np.ndarray, best: Best) -> int:
    """Bring ``best`` up to date with a tree; returns how many scores were computed."""
    norm, centre, root = tree
    points = np.column_stack([queries, np.zeros(len(queries))])
    total = norm + (queries**2).sum(1)

    def limits(asked: np.ndarray) -> np.ndarray:
        """Distances beyond which nothing can reach the best k, with room for rounding."""
        return np.sqrt(np.maximum(total[asked] - 2 * (best.scores[asked, -1] - 0.5), 0.0)) * (1 + 1e-9)

    everyone = np.arange(len(queries))
    queue = [(0.0, 0, everyone, np.zeros(len(queries)), distances(points, centre), root)]
    number = computed = 0
    while queue:
        _, _, asked, bound, to_centre, page = heapq.heappop(queue)
        needed = bound <= limits(asked)
        asked, to_centre = asked[needed], to_centre[needed]
        if not len(asked):
            continue
        reach = np.abs(to_centre[:, None] - page.near) - (0 if page.radius is None else page.radius)
        possible = reach <= limits(asked)[:, None]
        open_, now = np.flatnonzero(possible.any(0)), possible.any(1)
        if page.children is None:
            scores = np.rint(queries[asked[now]] @ page.vectors[open_, :-1].T)
            computed += scores.size
            best.add(asked[now], scores, page.ids[open_], own)
            continue
        for i in open_.tolist():
            some = possible[:, i]
            to_route = distances(points[asked[some]], page.vectors[i])
            low = np.maximum(0.0, to_route - page.radius[i])
            number += 1
            heapq.heappush(queue, (low.min(), number, asked[some], low, to_route, page.children[i]))
    return computed


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    Components x count as floor(``scale`` * x). Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; equal scores rank by id, and a query never
    finds its own id. Rows without an id or vector, with an empty vector or with
    a null or non-finite component take no part; vectors of different length do
    not meet. Of repeated rows with one id and vector, one counts.
    """
    whole = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall(F.col(vector_column).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_column).isNotNull() & finite & (F.size(vector_column) > 0))
    rows = usable.select(F.col(id_column).cast("long").alias("id"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
    rows = rows.groupBy("id", "v").agg(F.max("q").alias("q")).withColumn("d", F.size("v"))
    rows = stored(rows, "vectors")
    pivots: dict[int, np.ndarray] = {}
    for v, d in rows.select("v", "d").orderBy(F.xxhash64("id"), "v").limit(PIVOTS).toLocalIterator():
        pivots[d] = np.vstack([*pivots.get(d, ()), v])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number of the nearest pivot for every row."""
        for batch in batches:
            near = np.zeros(batch.num_rows, np.int32)
            sizes, vectors = batch.column(3).to_numpy(), batch.column(1)
            for d in set(sizes.tolist()) & set(pivots):
                of = np.flatnonzero(sizes == d)
                x = np.asarray(vectors.take(pa.array(of)).flatten()).reshape(-1, d)
                near[of] = ((pivots[d] ** 2).sum(1) - 2 * x @ pivots[d].T).argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near)], ["id", "v", "q", "d", "near"])

    rows = stored(rows.select("id", "v", "q", "d").mapInArrow(gather, "id long, v array<double>, q boolean, d int, near int"), "gathered")
    # Pivots share a tree while they have few vectors; one with many has several trees.
    sizes = rows.groupBy("d", "near").agg(F.count("*").alias("n"), F.count_if("q").alias("m"))
    before = F.sum("n").over(Window.partitionBy("d").orderBy("near")) - F.col("n")
    sizes = stored(sizes.withColumn("shelf", F.floor(before / TREE)), "vector-counts")
    dealt = rows.join(sizes, ["d", "near"])
    place = lambda total, size: F.pmod(F.xxhash64("id"), F.ceil(F.col(total) / size))

    def tree(key: tuple, table: pa.Table) -> pa.Table:
        v = np.array(table.column("v").combine_chunks().flatten()).reshape(table.num_rows, -1)
        planted = pickle.dumps(plant(v, table.column("id").to_numpy()))
        return pa.table({"d": pa.array([key[0].as_py()], pa.int32()), "block": pa.array([key[1].as_py()], pa.int64()), "tree": pa.array([planted], pa.binary())})

    shelved = dealt.select("id", "v", "d", (F.shiftleft("shelf", 32) + place("n", TREE)).alias("block"))
    trees = stored(shelved.groupBy("d", "block").applyInArrow(tree, "d int, block long, tree binary"), "trees")
    places = trees.groupBy("d").agg(F.collect_list("block").alias("blocks"))  # one number for every 16,384 vectors or so
    group = F.struct("d", "shelf", place("m", QUERIES).alias("part"))
    asked = dealt.where("q").groupBy("d", group.alias("group")).agg(F.collect_list(F.struct("id", "v")).alias("asked"))
    asked = asked.join(places, "d").select("d", F.explode("blocks").alias("block"), F.xxhash64("group").alias("group"), "asked")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory: dict[int, tuple[np.ndarray, Best]] = {}

        def found() -> Iterator[pa.RecordBatch]:
            for ids, best in memory.values():
                query, place = np.nonzero(best.scores > -np.inf)
                columns = ids[query], best.ids[query, place], best.scores[query, place].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])
            memory.clear()

        for batch in batches:
            for i in range(batch.num_rows):
                planted, asked = pickle.loads(batch.column(0)[i].as_py()), batch.column(2)[i].values
                ids = asked.field("id").to_numpy()
                points = np.asarray(asked.field("v").flatten()).reshape(len(ids), -1)
                group = batch.column(1)[i].as_py()
                if group not in memory:
                    if len(memory) == REMEMBERED:
                        yield from found()
                    memory[group] = ids, Best(np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), np.int64))
                search(planted, points, ids, memory[group][1])
        yield from found()

    met = trees.join(asked, ["d", "block"]).select("tree", "group", "asked")
    found = met.mapInArrow(find, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

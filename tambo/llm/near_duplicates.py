"""Near duplicates by a prefix-filtered similarity join on word shingles.

Texts are sets of hashed five-word shingles. Two sets with a Jaccard similarity
of 3/4 or more must share a shingle among the first quarter of each, whatever
the common order of shingles; taking rare ones first keeps the groups that
share one small. Equal sets are one set from the start.

A large group of near copies has a link between most of its pairs, and its
classes need only some of them. So each group first compares every set with one
centre, the set whose shingles are the most common ones; then only pairs that
are not yet connected are joined, with length, positional and suffix filters.
No link between different classes is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tambo.llm.components import connected_components
from tambo.llm.store import discard, stored
from tambo.llm.tokens import text_batches
from tambo.llm.words import Words, mixed

SHINGLE = 5
#: Counters of the table that estimates how common a shingle is (8 bytes each; the driver holds it).
COUNTERS = 1 << 20
#: 64-bit words of the short bit pattern that bounds the difference of two sets.
PATTERN = 16


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words = Words(column)
    shingles = words.shingles(SHINGLE)
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE:
            yield np.unique(shingles[a : b - SHINGLE + 1])
        elif b > a:
            short = np.array([b - a], np.uint64)  # arrays wrap around silently
            for h in words.hash[a:b]:
                short = mixed(short * np.uint64(0x9E3779B97F4A7C15) + h)
            yield short
        else:
            yield np.zeros(0, np.uint64)


def parities(s: np.ndarray) -> np.ndarray:
    """Packed bits, two or more for each shingle: whether an odd number of the set's shingles falls on each."""
    n_bits = max(PATTERN * 64, 1 << (2 * len(s)).bit_length())
    return np.packbits((np.bincount((s >> np.uint64(20) & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits) & 1).astype(np.uint8))


def folded(pattern: np.ndarray, n_bytes: int) -> np.ndarray:
    """The same set's pattern at a smaller width."""
    return np.bitwise_xor.reduce(pattern.reshape(-1, n_bytes))


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """In about how many texts each shingle occurs: counters by the hash's last bits, over all texts."""
    parts = 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in text_batches(batches):
            hashes = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column(1))])
            total += np.bincount((hashes & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        rows = [part.astype(np.int32).tobytes() for part in total.reshape(parts, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(rows, pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part] = sums.get(part, np.int64(0)) + np.frombuffer(counts, np.int32)
        rows = [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(rows, ["part", "counts"])

    schema = "part int, counts binary"
    summed = texts.mapInArrow(count, schema).repartition(parts, "part").mapInArrow(add, schema).collect()
    if not summed:
        return np.zeros(COUNTERS, np.int64)
    return np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(summed, key=lambda r: r["part"])])


def set_summaries(texts: DataFrame, counts: np.ndarray) -> DataFrame:
    """One row for each text: set size, two-part signature, commonness, rare-first prefix, short and full bit pattern."""
    shared = texts.sparkSession.sparkContext.broadcast(np.minimum(counts, (1 << 24) - 1).astype(np.uint64))
    names = ["doc", "n", "s1", "s2", "common", "prefix", "bits", "pattern"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in text_batches(batches):
            rows = []
            for s in shingle_sets(batch.column(1)):
                n = len(s)
                often = counts[s & np.uint64(COUNTERS - 1)]
                # Unique 64-bit order: rarest first, then by hash (the sort is stable and the set is sorted).
                order = np.argsort(often << np.uint64(40) | s >> np.uint64(24), kind="stable")
                first = s[order[: n - -(-3 * n // 4) + 1]].view(np.int64) if n else []
                pattern = parities(s)
                bits = folded(pattern, PATTERN * 8).view(np.int64)
                sums = [int(x) for x in np.array([s.sum(dtype=np.uint64), mixed(s + np.uint64(1)).sum(dtype=np.uint64)], np.uint64).view(np.int64)]
                rows.append((n, *(sums if n else (None, None)), float(often.mean()) if n else 0.0, first, bits, pattern.tobytes()))
            n, s1, s2, common, prefix, bits, pattern = zip(*rows) if rows else ((),) * 7
            columns = [pa.array(n, pa.int64()), pa.array(s1, pa.int64()), pa.array(s2, pa.int64()), pa.array(common, pa.float64())]
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (prefix, bits)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *lists, pa.array(pattern, pa.binary())], names)

    id_type = texts.schema["doc"].dataType.simpleString()
    schema = f"doc {id_type}, n long, s1 long, s2 long, common double, prefix array<long>, bits array<long>, pattern binary"
    return texts.mapInArrow(summarise, schema)


def may_link(n1: Column, n2: Column, p1: Column, p2: Column) -> Column:
    """Length and positional filters for two sets whose first common shingle is at places ``p1`` and ``p2``."""
    most = F.least(n1 - p1, n2 - p2)
    return (4 * F.least(n1, n2) >= 3 * F.greatest(n1, n2)) & (7 * most >= 3 * (n1 + n2))


def differing(a: str, b: str) -> Column:
    """Suffix filter: in how many shingles two sets differ at least, from the short patterns of ``a`` and ``b``."""
    return sum((F.bit_count(F.col(f"{a}.b{i}").bitwiseXOR(F.col(f"{b}.b{i}"))) for i in range(PATTERN)), F.lit(0))


def alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Suffix filter by full patterns: the pairs (a, b) that may link.

    The short patterns of long texts are too crowded to tell them apart; the
    full ones grow with the set and are still a fraction of its size.
    """
    members = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    patterns = stored(sets.join(members, "doc", "left_semi").select("doc", "n", "pattern"), "patterns")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, x, y in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4)):
                x, y = np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)
                width = min(len(x), len(y))
                keep.append(7 * int(np.bitwise_count(folded(x, width) ^ folded(y, width)).sum()) <= n)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(patterns.toDF("a", "n_a", "pattern_a"), "a").join(patterns.toDF("b", "n_b", "pattern_b"), "b")
    both = both.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "pattern_a", "pattern_b")
    id_type = sets.schema["doc"].dataType.simpleString()
    kept = stored(both.mapInArrow(compare, f"a {id_type}, b {id_type}").distinct(), "pairs")
    discard(patterns)
    return kept


def linked(pairs: DataFrame, texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sets have a similarity of 3/4 or more.

    Only the texts of pairs that pass the last filter are turned into whole sets.
    """
    pairs = alike(pairs, sets)
    id_type = texts.schema["doc"].dataType.simpleString()

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["doc", "shingles"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(100 * common >= 75 * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    members = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    wanted = texts.join(members, "doc", "left_semi").select("doc", "text")
    whole = stored(wanted.mapInArrow(full, f"doc {id_type}, shingles binary"), "full-sets")
    both = pairs.join(whole.toDF("a", "set_a"), "a").join(whole.toDF("b", "set_b"), "b").select("a", "b", "set_a", "set_b")
    links = stored(both.mapInArrow(verify, f"a {id_type}, b {id_type}"), "links")
    discard(whole, pairs)
    return links


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Size of each text's shingle set and the smallest id it is linked with, directly or through others.

    Two texts link at a Jaccard similarity of 3/4 or more over distinct
    five-word shingles, small and capital ASCII letters alike. Returns the id,
    ``n_shingles`` and ``component_id``. Null texts and texts without words have
    no shingles and link with nothing. Repeated rows each give a row. A row
    without an id takes no part in links and has a null component.
    """
    texts = docs.select(docs[id_column].alias("doc"), docs[text_column].cast("string").alias("text"))
    sums = stored(set_summaries(texts, shingle_counts(texts)), "shingle-sets")
    real = sums.where("n > 0 and doc is not null")
    classes = stored(real.groupBy("s1", "s2").agg(F.min("doc").alias("first")), "equal-sets")

    # One set of each class of equal ones; those that share a shingle of their prefixes, with the group's centre.
    alone = real.join(classes.select(F.col("first").alias("doc"), "s1", "s2"), ["doc", "s1", "s2"], "left_semi")
    places = alone.select("doc", "n", "common", F.posexplode("prefix").alias("place", "shingle"))
    group = "over (partition by shingle order by common desc, doc)"
    centre = [f"first(doc) {group} centre", f"first(n) {group} centre_n", f"first(place) {group} centre_place"]
    grouped = places.selectExpr("shingle", "doc", "n", "place", *centre, f"lead(doc) {group} following")
    shared = stored(grouped.where("doc != centre or following is not null").drop("following"), "shared-shingles")
    prefixed, sums = sums, stored(sums.drop("prefix", "common"), "set-sizes")
    discard(prefixed)
    firsts = classes.select(F.col("first").alias("doc"), "s1", "s2")
    bits = [F.get("bits", F.lit(i)).alias(f"b{i}") for i in range(PATTERN)]
    patterns = sums.join(firsts, ["doc", "s1", "s2"], "left_semi").select("doc", "n", *bits)

    to_centre = shared.where("doc != centre").where(
        may_link(F.col("n"), F.col("centre_n"), F.col("place"), F.col("centre_place"))
    )
    to_centre = to_centre.select(F.col("doc").alias("a"), F.col("centre").alias("b")).distinct()
    met = to_centre.join(patterns.alias("x"), F.col("a") == F.col("x.doc")).join(patterns.alias("y"), F.col("b") == F.col("y.doc"))
    close = stored(met.where(7 * differing("x", "y") <= F.col("x.n") + F.col("y.n")).select("a", "b"), "pairs")
    links = linked(close, texts, sums)
    roots = stored(connected_components(links), "roots")
    discard(close, links)

    # Pairs that share a shingle but are not connected yet.
    rooted = shared.select("shingle", "doc", "n", "place").join(roots, F.col("doc") == F.col("node"), "left")
    rooted = rooted.select("shingle", "doc", "n", "place", F.coalesce("root", "doc").alias("root"))
    open_groups = rooted.groupBy("shingle").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y")
    apart = rooted.join(open_groups.select("shingle"), "shingle", "left_semi")
    apart = stored(apart.join(patterns.drop("n"), "doc"), "unconnected")
    a, b = apart.alias("a"), apart.alias("b")
    both = F.col("a.n") + F.col("b.n")
    rest = a.join(
        b,
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.root") < F.col("b.root"))
        & may_link(F.col("a.n"), F.col("b.n"), F.col("a.place"), F.col("b.place"))
        & (7 * differing("a", "b") <= both),  # linked sets differ in a seventh of their shingles at most
    )
    rest = stored(rest.select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b")).distinct(), "pairs")
    tree = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    more = linked(rest, texts, sums)
    roots = connected_components(tree.union(more))
    discard(rest, more, apart, shared)

    named = sums.select("doc", "n", "s1", "s2").join(classes, ["s1", "s2"], "left")
    named = named.join(roots, F.col("first") == F.col("node"), "left")
    component = F.when(F.col("doc").isNotNull(), F.coalesce("root", "first", "doc"))
    return named.select(F.col("doc").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that have a near copy with a smaller id; rows without an id stay."""
    groups = near_duplicates(docs, id_column, text_column)
    copies = groups.where(F.col(id_column) != F.col("component_id")).select(id_column)
    return docs.join(stored(copies, "near-copies"), id_column, "left_anti").select(*docs.columns)

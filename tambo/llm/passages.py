"""Passages that repeat across documents, found by collinear chaining.

Documents share seeds: hashes of short word sequences, thinned so that any run
of ``WINDOW + SEED - 1`` equal words keeps one. Each seed is matched with its
first occurrence, so a passage in very many documents costs one match for each.
Matches of two documents that keep their order form chains; a Fenwick tree
finds the best chain under a cost for gaps. Each match of a chain is aligned word
by word in both directions, which bridges changed, added and missing words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tambo.llm.store import discard, stored
from tambo.llm.tokens import text_batches
from tambo.llm.words import Words

SEED, WINDOW = 6, 16
#: Cost of each word between two matches, on either side; a match gains SEED.
GAP_COST = 0.1
#: Words on either side of a seed that are compared; enough to meet the next seed of an equal run.
AROUND = 20
#: A seed with more than one in this many of all places is spread over tasks; there are at most as many such seeds.
FREQUENT = 10_000
SCHEMA = "`{0}` {1}, start int, end int, n_words int, earlier_id {1}, text_key long"


def seeds(words: Words) -> np.ndarray:
    """Places of the words that start a seed: the least hash of every window of WINDOW sequences."""
    h = words.shingles(SEED)
    if not len(h):
        return np.zeros(0, np.int64)
    last = np.full(len(words.hash) + 1, False)
    for back in range(1, SEED):  # sequences that would run into the next text
        last[np.maximum(words.first[1:] - back, 0)] = True
    h[last[: len(h)]] = np.uint64(2**64 - 1)

    def slide(x: np.ndarray, pick: np.ufunc, forward: bool) -> np.ndarray:
        step, x = 1, x.copy()
        while step < WINDOW:
            if forward:
                x[:-step] = pick(x[:-step], x[step:])
            else:
                x[step:] = pick(x[step:], x[:-step])
            step *= 2
        return x

    least = slide(h, np.minimum, True)
    return np.flatnonzero((slide(least, np.maximum, False) == h) & (h != np.uint64(2**64 - 1)))


def reach(a: bytes, b: bytes) -> int:
    """How many words of ``a`` align with ``b`` from the start, across single changes that two equal words follow."""
    if a == b and 0 not in a:
        return len(a)
    i = j = best = 0
    while i < len(a) and j < len(b):
        if a[i] == b[j] and a[i]:
            i, j = i + 1, j + 1
            best = i
            continue
        for di, dj in ((1, 1), (1, 0), (0, 1)):
            x = a[i + di : i + di + 2]
            if len(x) == 2 and x == b[j + dj : j + dj + 2] and all(x):
                i, j = i + di, j + dj
                break
        else:
            break
    return best


def chains(matches: list[tuple[int, int]]) -> Iterator[list[int]]:
    """Best chains of matches (place, earlier place), sorted by place; each match is in one chain at most."""
    ranks = {y: r + 1 for r, y in enumerate(sorted({y for _, y in matches}))}
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(ranks) + 1)
    score, before, waiting = [0.0] * len(matches), [-1] * len(matches), []
    for i, (x, y) in enumerate(matches):
        if waiting and matches[waiting[0]][0] < x:  # matches at one place don't follow each other
            for k in waiting:
                r, entry = ranks[matches[k][1]], (score[k] + GAP_COST * sum(matches[k]), k)
                while r < len(tree):
                    tree[r] = max(tree[r], entry)
                    r += r & -r
            waiting = []
        r, best = ranks[y] - 1, (-1e18, -1)
        while r:
            best = max(best, tree[r])
            r -= r & -r
        value = best[0] - GAP_COST * (x + y)
        score[i], before[i] = (SEED + value, best[1]) if value > 0 else (SEED, -1)
        waiting.append(i)
    used: set[int] = set()
    for i in sorted(range(len(matches)), key=score.__getitem__, reverse=True):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = before[i]
        if chain:
            yield chain[::-1]


def whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with one value in the first column stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0)
        if not len(keys):
            continue
        changes = np.flatnonzero(keys.slice(1).to_numpy(zero_copy_only=False) != keys.slice(0, len(keys) - 1).to_numpy(zero_copy_only=False))
        if held and held[-1].column(0)[-1] != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if len(changes):
            cut = int(changes[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def joined(spans: list[tuple[int, int, object]]) -> Iterator[tuple[int, int, object]]:
    """Join spans that overlap or stand two words apart; each keeps the source of its longest part."""
    now = None
    for a, b, source in sorted(spans, key=lambda s: s[:2]):
        if now and a <= now[1] + 2:
            now = (now[0], max(b, now[1]), source if b - a > now[3] else now[2], max(b - a, now[3]))
            continue
        if now:
            yield now[:3]
        now = (a, b, source, b - a)
    if now:
        yield now[:3]


def covered(rows: list[tuple], least: int) -> Iterator[tuple[int, int, object]]:
    """Passages of one text from its matches (earlier document, place, earlier place, contexts).

    Every match of a chain is aligned on both sides, so the words between two
    matches belong to a passage only if they align too.
    """
    spans, start = [], 0
    for end in range(1, len(rows) + 1):
        if end < len(rows) and rows[end][0] == rows[start][0]:
            continue
        group = rows[start:end]
        for chain in chains([(r[1], r[2]) for r in group]):
            aligned = []
            for source, place, _, own, other in (group[i] for i in chain):
                left = reach(own[:AROUND][::-1], other[:AROUND][::-1])
                right = reach(own[AROUND + SEED :], other[AROUND + SEED :])
                aligned.append((place - left, place + SEED + right, source))
            spans += joined(aligned)
        start = end
    return (span for span in joined(spans) if span[1] - span[0] >= least)


def repeated_passages(
    docs: DataFrame, least_words: int = 45, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Passages of ``least_words`` words or more that an earlier document has too, exactly or nearly.

    Earlier means a smaller id, so the first document keeps its passage. Returns
    the id, ``start`` and ``end`` (numbers of the first word and of the word
    after the last, from 0), ``n_words``, ``earlier_id`` (a document with the
    longest part of it) and ``text_key`` (a hash of id and text). Null texts,
    texts without words and rows without an id have none. Rows that share an id
    are never compared with each other; each has its own passages by its key.
    """
    texts = docs.select(docs[id_column].alias("doc"), docs[text_column].cast("string").alias("text"))
    texts = texts.where("doc is not null").withColumn("version", F.hash("text"))
    id_type = texts.schema["doc"].dataType.simpleString()
    around = np.arange(-AROUND, SEED + AROUND)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Seeds that occur more than once in a batch, and the number of all seeds under null."""
        for batch in text_batches(batches):
            words = Words(batch.column(1))
            at = seeds(words)
            found, n = np.unique(words.shingles(SEED)[at].view(np.int64), return_counts=True)
            found, n = found[n > 1], n[n > 1]
            values = pa.array(np.append(found, 0), mask=np.append(np.zeros(len(found), bool), True))
            yield pa.RecordBatch.from_arrays([values, pa.array(np.append(n, len(at)))], ["seed", "n"])

    def find(only: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Places of all seeds, or of ``only`` these, with the words around them."""

        def places_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_batches(batches):
                words = Words(batch.column(1))
                at = seeds(words)
                hashes = words.shingles(SEED)[at].view(np.int64)
                if only is not None:
                    wanted = np.isin(hashes, only)
                    at, hashes = at[wanted], hashes[wanted]
                document = np.searchsorted(words.first, at, side="right") - 1
                begin, end = words.first[document], words.first[document + 1]
                places = at[:, None] + around
                inside = (places >= begin[:, None]) & (places < end[:, None])
                short = np.append((words.hash % np.uint64(255) + np.uint64(1)).astype(np.uint8), 0)
                context = np.where(inside, short[np.clip(places, 0, len(short) - 1)], 0).astype(np.uint8)
                context = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(len(around)), len(at), [None, pa.py_buffer(context.tobytes())]
                ).cast(pa.binary())
                row = pa.array(document)
                columns = [pa.array(hashes), batch.column(0).take(row), batch.column(2).take(row), pa.array((at - begin).astype(np.int32)), context]
                yield pa.RecordBatch.from_arrays(columns, ["seed", "doc", "version", "place", "context"])

        return places_of

    shape = f"seed long, doc {id_type}, version int, place int, context binary"
    counts = texts.mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    counts = stored(counts, "repeated-seeds")
    total = counts.where("seed is null").agg(F.sum("n")).first()[0] or 0
    frequent = [r.seed for r in counts.where((F.col("n") > total / FREQUENT) & F.col("seed").isNotNull()).select("seed").collect()]
    discard(counts)

    found = texts.mapInArrow(find(None), shape)
    spread, earlier = F.lit(0), F.first(F.struct("doc", "place", "context"))
    if frequent:  # their first places are found by a minimum that every task prepares, and their rows are spread
        firsts = texts.mapInArrow(find(np.array(frequent)), shape).groupBy("seed").agg(F.min(F.struct("doc", "place", "context")).alias("known"))
        found = found.join(stored(firsts, "first-places"), "seed", "left")
        spread = F.when(F.col("known").isNotNull(), F.xxhash64("doc", "version", "place")).otherwise(0)
    one_seed = Window.partitionBy("seed", "spread").orderBy("doc", "place")
    matches = found.withColumn("spread", spread).withColumn("earlier", earlier.over(one_seed))
    if frequent:
        matches = matches.withColumn("earlier", F.coalesce("known", "earlier"))
    matches = matches.where("doc != earlier.doc")
    matches = stored(matches.selectExpr("xxhash64(doc, version) AS key", "doc", "earlier.doc e", "place", "earlier.place p", "context", "earlier.context c"), "matches")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            keys, ids, *columns = [c.to_pylist() for c in table.columns]
            rows, start, out = list(zip(*columns)), 0, []
            for end in range(1, len(rows) + 1):
                if end == len(rows) or keys[end] != keys[start]:
                    out += [(ids[start], a, b, b - a, e, keys[start]) for a, b, e in covered(rows[start:end], least_words)]
                    start = end
            id_kind = table.schema.field(1).type
            kinds = [id_kind, pa.int32(), pa.int32(), pa.int32(), id_kind, pa.int64()]
            values = zip(*out) if out else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(values, kinds)], [id_column, "start", "end", "n_words", "earlier_id", "text_key"]
            )

    ordered = matches.repartition("key").sortWithinPartitions("key", "e", "place", "p")
    return ordered.mapInArrow(chain, SCHEMA.format(id_column, id_type))


def without_passages(
    docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The same rows with the ``passages`` cut from their texts; the white space before a passage goes with it.

    Null and empty texts, rows without an id and texts without passages stay as
    they are. Of rows with one id, each loses the passages of its own text.
    """
    spans = F.array_distinct(F.sort_array(F.collect_list(F.struct("start", "end"))))
    cuts = passages.groupBy("text_key").agg(spans.alias("cuts"))
    joined = docs.join(cuts, F.xxhash64(docs[id_column], F.hash(docs[text_column].cast("string"))) == cuts["text_key"], "left")
    schema, place = docs.schema, docs.columns.index(text_column)
    numbered = [str(i) for i in range(len(schema) + 1)]  # the input may have any names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for row, spans in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if not spans or texts[row] is None:
                    continue
                words, text = Words(batch.column(place).slice(row, 1)), texts[row].encode()
                parts, at = [], 0
                for span in spans:
                    begin = words.end[span["start"] - 1] if span["start"] else 0
                    parts.append(text[at:begin])
                    at = words.end[min(span["end"], len(words.end)) - 1]
                texts[row] = b"".join([*parts, text[at:]]).decode()
            columns = batch.columns[: len(schema)]
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return joined.select(*[docs[c] for c in docs.columns], cuts["cuts"]).toDF(*numbered).mapInArrow(cut, schema)

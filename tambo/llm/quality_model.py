"""Document quality from a regularised quadratic discriminant.

Each class (good, bad) is a Gaussian over transformed statistics of a text.
Class covariances shrink towards the pooled variances. A score compares the two
log densities, whose Mahalanobis distances come from Cholesky factors that are
computed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tambo.llm.held_out import is_held_out
from tambo.llm.store import stored
from tambo.llm.tokens import text_batches
from tambo.llm.words import Words

FEATURES = ["length", "word_length", "capitals", "digits", "symbols", "stops", "marks", "same_next", "distinct", "lines"]
CLASSES = [
    np.isin(np.arange(256), list(characters))
    for characters in (
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]\\^~=+_@/", b".,;:", b"!?", b"\n",
    )
]


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text: logarithms of sizes, arc sines of shares."""
    w = Words(column)
    n_words, n_bytes = np.diff(w.first), np.diff(w.offsets)

    def by_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at])

    same = np.zeros(len(w.hash), bool)
    same[1:] = w.hash[1:] == w.hash[:-1]
    same[w.first[:-1][n_words > 0]] = False
    distinct = np.array([len(np.unique(w.hash[a:b])) for a, b in zip(w.first, w.first[1:])])
    in_words = np.maximum(by_text(w.end - w.start, w.first), 1)
    capitals, digits, symbols, stops, marks, lines = [by_text(c[w.data], w.offsets) for c in CLASSES]
    share = lambda part, whole: np.arcsin(np.sqrt(np.minimum(part / np.maximum(whole, 1), 1)))
    return np.column_stack([
        np.log1p(n_bytes), np.log1p(in_words / np.maximum(n_words, 1)),
        share(capitals, in_words), share(digits, in_words), share(symbols, in_words), share(stops, in_words),
        share(marks, in_words), share(by_text(same, w.first), n_words),
        np.log1p(distinct) / np.log1p(np.maximum(n_words, 1)), share(lines, n_words),
    ])


class Discriminant:
    """Two Gaussians, from each class's number of rows, sums and sums of products."""

    def __init__(self, moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float):
        self.classes = []
        total = sum(n for n, _, _ in moments.values())
        within = [products - np.outer(sums, sums) / n for n, sums, products in moments.values() if n]
        pooled = np.diag(np.diag(sum(within)) / max(total, 1) + 1e-4) if within else None
        for label in (0, 1):
            n, sums, products = moments.get(label, (0, None, None))
            if not n:
                continue
            covariance = (products - np.outer(sums, sums) / n) / n
            factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * pooled)
            self.classes.append((label, sums / n, np.linalg.inv(factor), np.log(np.diag(factor)).sum(), np.log(n / total)))

    def score(self, x: np.ndarray) -> np.ndarray:
        if len(self.classes) < 2:
            return np.full(len(x), float(self.classes[0][0]) if self.classes else 0.5)
        density = [
            prior - spread - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(1)
            for _, mean, inverse, spread, prior in self.classes
        ]
        # The statistics depend on each other, so their joint evidence is averaged rather than added up.
        return 1 / (1 + np.exp(-np.clip((density[1] - density[0]) / x.shape[1], -700, 700)))


def measure_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The statistics of every whole text, in one column each."""
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            columns = [pa.array(c) for c in text_statistics(batch.column(1)).T]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_column, *FEATURES])

    schema = f"`{id_column}` {id_type}, " + ", ".join(f"{f} double" for f in FEATURES)
    return rows.mapInArrow(measure, schema)


def learn_quality(
    measured: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality", shrinkage: float = 0.1
) -> Discriminant:
    """The discriminant of all labelled rows that are not held out; only sums reach the driver."""
    known = labels.select(labels[id_column], labels[label_column].cast("int").alias("_label")).where("_label in (0, 1)")
    products = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    sums = (
        measured.where(~is_held_out(id_column))
        .join(known, id_column)
        .groupBy("_label")
        .agg(
            F.count("*").alias("n"),
            *[F.sum(f).alias(f) for f in FEATURES],
            *[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in products],
        )
    )
    moments = {}
    for row in sums.collect():
        square = np.zeros((len(FEATURES), len(FEATURES)))
        for a, b in products:
            i, j = FEATURES.index(a), FEATURES.index(b)
            square[i, j] = square[j, i] = row[f"{a}*{b}"]
        moments[row["_label"]] = (row["n"], np.array([row[f] for f in FEATURES]), square)
    return Discriminant(moments, shrinkage)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    shrinkage: float = 0.1,
) -> DataFrame:
    """Quality score of every whole text, learnt from all labelled rows that are not held out.

    Returns the id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from
    0.5 on). Null and empty texts have the statistics of a text without words.
    Without labels every score is 0.5; with labels of one class only, that
    class. Repeated rows each give a row.
    """
    measured = stored(measure_texts(docs, id_column, text_column), "text-statistics")
    model = learn_quality(measured, labels, id_column, label_column, shrinkage)
    id_type = measured.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in FEATURES])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], [id_column, "score"])

    scored = measured.mapInArrow(score, f"`{id_column}` {id_type}, score double")
    return scored.select(
        id_column, is_held_out(id_column).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def of_good_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality"
) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores 0.5 or more. No text is shuffled."""
    model = learn_quality(measure_texts(docs, id_column, text_column), labels, id_column, label_column)
    place = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, column=place):
            yield batch.filter(pa.array(model.score(text_statistics(batch.column(place))) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)

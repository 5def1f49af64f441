"""Toxic spans and document scores from a linear-chain conditional random field.

Tokens are runs of letters, tagged toxic or not. A token's weight is the sum of
learnt weights of its word, beginnings and ending (hashed), and a transition
matrix ties neighbours. With two tags a forward or backward message is one
number, the log ratio of the tags, so all texts of a batch advance together.

Labelled tokens come from labelled documents: in a toxic document the words
that toxic documents have far more often than others are tagged toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tambo.llm.held_out import is_held_out
from tambo.llm.tokens import text_batches
from tambo.llm.words import NOT_LETTER, Words, mixed

#: Number of hashed weights (a power of two).
WEIGHTS = 1 << 18
PREFIXES, SUFFIX = (4, 5, 6), 4
#: Tokens in a training sequence.
SPAN = 24


def token_features(words: Words) -> np.ndarray:
    """Places of each token's weights: the word, its beginnings and its ending."""
    length = words.end - words.start
    parts = [words.hash]
    for k in PREFIXES:
        parts.append(np.where(length > k, words.hash_of(words.start, np.minimum(words.start + k, words.end)), 0))
    parts.append(np.where(length > SUFFIX, words.hash_of(np.maximum(words.end - SUFFIX, words.start), words.end), 0))
    kinds = np.arange(len(parts), dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019)
    return np.column_stack([(mixed(p.astype(np.uint64) ^ k) >> np.uint64(46)).astype(np.int32) for p, k in zip(parts, kinds)])


def messages(gain: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the tokens before and after each token say: odds of its toxic tag.

    ``gain`` has each token's own odds, ``first`` where each text's tokens start
    (and the end), ``transitions[a, b]`` the weight of tag a before tag b.
    """
    (a, b), (c, d) = np.exp(transitions)
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    starts, ends, length = first[:-1][order], first[1:][order] - 1, length[order]
    running = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left").tolist()
    forward, backward = np.ones(len(gain)), np.ones(len(gain))
    ahead = back = None
    for step, n in enumerate(running):  # the texts that have more than ``step`` tokens
        at, until = starts[:n] + step, ends[:n] - step
        if step:
            ahead, back = ahead[:n], back[:n]
            forward[at] = ahead = (ahead * d + b) / (ahead * c + a)
            backward[until] = back = (back * d + c) / (back * b + a)
            ahead, back = ahead * gain[at], back * gain[until]
        else:
            ahead, back = gain[at], gain[until]
    return forward, backward


def gains(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(weights[features].sum(1), -30, 30))


def fit(
    features: np.ndarray, tags: np.ndarray, steps: int = 20, penalty: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and transitions of greatest penalised likelihood; ``tags`` has ``SPAN`` tokens a row."""
    n = len(tags)
    weights, transitions = np.zeros(WEIGHTS), np.zeros((2, 2))
    squares, squares_t = np.full(WEIGHTS, 1e-8), np.full((2, 2), 1e-8)
    first = np.arange(n + 1) * SPAN
    seen = np.array([[((tags[:, :-1] == a) & (tags[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(steps):
        gain = gains(features, weights)
        forward, backward = messages(gain, first, transitions)
        odds = forward * gain * backward
        slope = np.bincount(features.ravel(), np.repeat(tags.ravel() - odds / (1 + odds), features.shape[1]), WEIGHTS)
        slope = slope / n - penalty * weights
        left, right = (forward * gain).reshape(n, SPAN)[:, :-1], (backward * gain).reshape(n, SPAN)[:, 1:]
        both = np.stack([np.ones_like(left), right, left, left * right]) * np.exp(transitions).reshape(4, 1, 1)
        slope_t = (seen - (both / both.sum(0)).sum((1, 2)).reshape(2, 2)) / n - penalty * transitions
        squares, squares_t = squares + slope**2, squares_t + slope_t**2
        weights = weights + 0.5 * slope / np.sqrt(squares)
        transitions = transitions + 0.2 * slope_t / np.sqrt(squares_t)
    return weights, transitions


def labelled_tokens(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features and tags of training sequences cut from labelled documents."""
    words = Words(texts, NOT_LETTER)
    features = token_features(words)
    document = np.repeat(np.arange(len(toxic)), np.diff(words.first))
    kinds, kind = np.unique(words.hash, return_inverse=True)
    once = np.unique(np.column_stack([document, kind]), axis=0) if len(kind) else np.zeros((0, 2), int)
    bad = toxic[once[:, 0]]
    in_toxic, in_clean = (np.bincount(once[:, 1][x], minlength=len(kinds)) for x in (bad, ~bad))
    lift = ((in_toxic + 0.1) / max(bad_n := toxic.sum(), 1)) / ((in_clean + 0.1) / max(len(toxic) - bad_n, 1))
    common = in_toxic >= max(3, 0.02 * bad_n)  # a word of a few copies of one document says little
    tag = (common & (lift >= 12))[kind] & toxic[document]
    # Sequences with a toxic token, and all of the other documents.
    rows = len(tag) // SPAN
    tags = tag[: rows * SPAN].reshape(rows, SPAN).astype(np.int8)
    hot = np.flatnonzero(tags.any(1))
    cold = np.flatnonzero(~tags.any(1) & ~toxic[document[: rows * SPAN : SPAN]])
    keep = np.concatenate([hot, cold])
    return features[: rows * SPAN].reshape(rows, SPAN, -1)[keep].reshape(-1, features.shape[1]), tags[keep]


def training_documents(
    docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, rows: int, size: int
) -> tuple[pa.Array, np.ndarray]:
    """Up to ``rows`` labelled documents of each class with up to ``size`` bytes in all, in the order of a hash."""
    known = labels.select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("toxic"))
    known = known.where(~is_held_out("id")).withColumn("place", F.xxhash64("id"))
    chosen = [known.where(F.col("toxic") == c).orderBy("place").limit(rows) for c in (0, 1)]
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")).where("text != ''")
    found = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id")
    sizes = found.select("id", "toxic", "place", F.octet_length("text").alias("size")).orderBy("place", "id").limit(2 * rows).toPandas()
    fit, total = [], 0
    for n in sizes["size"]:  # a text too large for what is left is passed over
        fit.append(total + n <= size)
        total += n * fit[-1]
    fits = sizes[np.array(fit, bool)]
    if not len(fits):
        return pa.array([], pa.string()), np.zeros(0, bool)
    ids = docs.sparkSession.createDataFrame(fits[["id", "toxic"]].drop_duplicates("id"))
    got = texts.join(F.broadcast(ids), "id").select("text", "toxic").toArrow()
    return got.column("text").combine_chunks(), got.column("toxic").to_numpy() == 1


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    training_rows: int = 1500,
    training_bytes: int = 24_000_000,
    threshold: float = 0.7,
) -> DataFrame:
    """Toxicity score and toxic spans of every whole text.

    The model learns from up to ``training_rows`` labelled documents of each
    class that are not held out, of up to ``training_bytes`` together. Returns
    the id, ``held_out``, ``score`` (the highest chance of a toxic tag),
    ``predicted`` (1 from ``threshold`` on) and ``spans``: start and end, in
    bytes of UTF-8, of each run of tokens that are toxic with a chance from
    ``threshold`` on. Texts without letters, null included, score 0 and have no
    spans; so do all texts if the labels have one class only. Repeated rows each give a row.
    """
    texts, toxic = training_documents(docs, labels, id_column, text_column, label_column, training_rows, training_bytes)
    weights, transitions = np.full(WEIGHTS, -30.0), np.zeros((2, 2))
    if toxic.any() and not toxic.all():
        weights, transitions = fit(*labelled_tokens(texts, toxic))
    model = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), transitions))
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, transitions = model.value
        for batch in text_batches(batches, size=4 << 20):
            words = Words(batch.column(1), NOT_LETTER)
            gain = gains(token_features(words), weights).astype(float)
            forward, backward = messages(gain, words.first, transitions)
            odds = forward * gain * backward
            chance = np.append(odds / (1 + odds), 0.0)
            some = np.diff(words.first) > 0
            score = np.zeros(len(some))
            score[some] = np.maximum.reduceat(chance, words.first[:-1][some]) if some.any() else 0
            hot = np.flatnonzero(chance >= threshold)
            document = np.searchsorted(words.first, hot, side="right") - 1
            new = np.ones(len(hot), bool)
            new[1:] = (np.diff(hot) > 1) | (np.diff(document) > 0)
            begin, document = hot[new], document[new]
            end = hot[np.append(np.flatnonzero(new)[1:] - 1, len(hot) - 1)] if len(hot) else hot
            shift = words.offsets[document]
            found = pa.StructArray.from_arrays(
                [pa.array((x - shift).astype(np.int32)) for x in (words.start[begin], words.end[end])], fields=list(span)
            )
            places = pa.array(np.searchsorted(document, np.arange(len(some) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.ListArray.from_arrays(places, found)], [id_column, "score", "spans"]
            )

    scored = rows.mapInArrow(tag, f"`{id_column}` {id_type}, score double, spans array<struct<start:int,end:int>>")
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(id_column, is_held_out(id_column).alias("held_out"), "score", predicted, "spans")

"""Learnt scores on held-out labels, and vector search against all products."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tambo.llm.quality_model import of_good_quality, score_quality
from tambo.llm.toxicity import messages, score_toxicity
from tambo.llm.vector_search import top_inner_products


@pytest.fixture(scope="module")
def corpus(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return [spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels")]


@pytest.mark.parametrize("score, label", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_held_out_accuracy(corpus, score, label):
    docs, labels = corpus
    scores = score(docs, labels)
    assert scores.count() == docs.count()
    held = scores.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert len(held) > 80
    assert np.mean([p == y for p, y in held]) > 0.93


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_scores_without_labels_and_with_odd_texts(spark, corpus, score):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (None, "a b", 1), (2, "", 1)], "doc_id long, text string, score int")
    rows = score(docs, corpus[1].where("false")).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert score(docs.where("false"), corpus[1]).count() == 0


def test_quality_filter_keeps_columns(corpus):
    docs, labels = corpus
    kept = of_good_quality(docs.withColumn("words", F.lit(1)), labels)
    assert kept.columns == [*docs.columns, "words"]
    good = kept.join(labels, "doc_id").groupBy("quality").count().collect()
    assert {r.quality: r["count"] for r in good}[1] > 300


def test_messages_give_exact_marginals():
    rng = np.random.default_rng(1)
    transitions, first = rng.normal(size=(2, 2)), np.array([0, 3, 3, 8])
    weight = rng.normal(size=8)
    forward, backward = messages(np.exp(weight), first, transitions)
    odds = forward * np.exp(weight) * backward
    for a, b in zip(first, first[1:]):
        total, hot = 0.0, np.zeros(b - a)
        for tags in np.ndindex(*[2] * (b - a)):
            p = np.exp(np.dot(tags, weight[a:b]) + sum(transitions[x, y] for x, y in zip(tags, tags[1:])))
            total, hot = total + p, hot + p * np.array(tags)
        assert np.allclose(hot / total, (odds / (1 + odds))[a:b])


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(900, 8)), np.repeat(rng.normal(size=(1, 8)), 700, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [float("nan")] * 8), (5040, [1.0, None]), (None, [1.0] * 8), (5060, [])]
    found = top_inner_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect()}
    whole, ids, want = np.floor(vectors * 64).astype(int), np.arange(len(vectors)), set()
    for q in range(0, len(vectors), 20):
        score = whole @ whole[q]
        best = np.lexsort((ids, -score))
        want |= {(q, k + 1, int(i), int(score[i])) for k, i in enumerate(best[best != q][:20])}
    assert got == want


def test_one_very_long_text_does_not_leave_the_model_untrained(corpus):
    docs, labels = corpus
    known = labels.where("crc32(cast(doc_id as string)) % 3 != 1 and toxic = 0").orderBy(F.xxhash64("doc_id")).first().doc_id
    long = docs.withColumn("text", F.when(F.col("doc_id") == known, F.repeat(F.lit("word "), 300_000)).otherwise(F.col("text")))
    scores = score_toxicity(long, labels, training_bytes=1_000_000).join(labels, "doc_id").where("held_out")
    assert scores.where("toxic = 1 and predicted = 1").count() > 0.7 * scores.where("toxic = 1").count() > 0

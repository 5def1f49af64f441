"""The corpus pipeline: what every stage keeps and changes, on made-up documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [f"word{i}" for i in range(2000)]


def prose(n, seed):
    rng = random.Random(seed)
    return ". ".join(" ".join(rng.choices(WORDS, k=9)) for _ in range(n // 9)) + "."


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Good prose, junk, near copies, a shared passage, a repeated id and missing values."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [prose(180, i) for i in range(60)]
    passage = prose(90, 999)
    texts = [(i, t, 1) for i, t in enumerate(good)] + [(100 + i, "$$$ %%% " * (20 + i) + "\n\n###", 0) for i in range(60)]
    texts += [(200 + i, good[i] + " end", 1) for i in range(10)] + [(300 + i, f"{prose(180, 400 + i)} {passage} {prose(90, 600 + i)}", 1) for i in range(6)]
    texts += [(301, prose(180, 777), 1), (401, None, 0), (402, "", 0)]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t, _ in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(sorted({(i, q, 0) for i, _, q in texts}), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages(spark, base):
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = stages["quality classifier"](spark, docs, base)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and len(ids & set(range(60))) >= 58 and len(ids & set(range(100, 160))) <= 2
    single = stages["n-gram Jaccard join"](spark, docs.where("text is not null"), base)
    left = {r.doc_id for r in single.collect()}
    assert single.columns == docs.columns and set(range(60)) <= left and not left & set(range(200, 210))
    cut = stages["substring dedup"](spark, docs, base)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    shared = cut.where(F.col("text").contains(prose(90, 999)[:-1])).collect()
    assert [r.doc_id for r in shared] == [300] and cut.where("n_chars != coalesce(length(text), 0)").where("text is not null").count() == 0
    mixed = stages["mixing sources to target weights"](spark, docs, base)
    assert mixed.columns == docs.columns and set(mixed.select("doc_id").distinct().toPandas().doc_id) <= set(docs.toPandas().doc_id)


def test_whole_run(spark, base):
    rows = corpus_pipeline.run(spark, base).collect()
    assert len(rows) > 30 and {r.doc_id for r in rows} <= {*range(60), *range(300, 306)}
    assert all(len(np.frombuffer(r.token_ids, "<u4")) == r.n_tokens > 0 for r in rows)

"""Hard negatives, whitening and chat formatting against direct computation on small rows, odd ones among them."""

import os
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tambo.llm.chat import chat_digests, escape, format_chats, read_turns, unescape
from tambo.llm.hard_negatives import Block, Range, hard_negatives, walk
from tambo.llm.whitening import leading_eigenpairs, whitened_components

SCHEMA = "vec_id long, embedding array<double>, label int, id int, block string, d int"
ODD = [(9000, None, 1), (9100, [float("nan")] * 6, 1), (9200, [1.0, None], 1), (None, [1.0] * 6, 1), (9300, [], 2), (9400, [0.5] * 6, None)]


def vector_table(spark, vectors, labels, odd=ODD):
    """Rows with further columns whose names the operators use themselves."""
    rows = [(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame([(*r, 7, "x", 0) for r in rows + odd], SCHEMA)


def test_hard_negatives_equal_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = np.vstack([rng.normal(size=(600, 6)), np.repeat(rng.normal(size=(1, 6)), 300, axis=0)]) / 2
    labels = np.append(rng.integers(0, 3, 600), np.full(300, 1))
    odd = [*ODD, (3, vectors[3].tolist(), int(labels[3]))]  # a repeated row
    found = hard_negatives(vector_table(spark, vectors, labels, odd), F.col("vec_id") % 50 == 0)
    got = {(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in found.collect()}
    x, want = np.floor(vectors * 256).astype(int), set()
    ids = np.arange(len(x))
    for a in range(0, len(x), 50):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        order = order[order != a]
        others = order[labels[order] != labels[a]]
        for p in order[labels[order] == labels[a]][:5]:
            near = others[(80 * score[p] <= 100 * score[others]) & (score[others] <= score[p])]
            want |= {(a, int(p), r + 1, int(n), int(score[p]), int(score[n])) for r, n in enumerate(near[:5])}
    assert got == want and len(got) > 100
    assert hard_negatives(vector_table(spark, [], [], []), F.col("vec_id") % 50 == 0).count() == 0


def test_walk_ends_before_all_rows_are_scored():
    rng = np.random.default_rng(2)
    x = np.floor(rng.exponential(size=(4000, 3)) * 100)
    block = Block(np.arange(4000), np.zeros(4000), x, np.argsort(-x.T, axis=1, kind="stable"))
    best = Range(-np.inf, np.inf, 5)
    scored = walk(block, np.array([3.0, 1.0, 2.0]), np.ones(4000, bool), [best])
    assert scored < 2000
    score = x @ [3.0, 1.0, 2.0]
    assert best.ids.tolist() == np.lexsort((np.arange(4000), -score))[:5].tolist()


@pytest.mark.parametrize("rows, dim, count", [(400, 90, 6), (300, 8, 32), (12, 40, 32), (500, 200, 5)])
def test_eigenpairs_equal_a_direct_solution(rows, dim, count):
    x = np.random.default_rng(dim).normal(size=(rows, dim)) * np.arange(1, dim + 1) ** -0.3
    matrix = x.T @ x / rows
    values, axes = leading_eigenpairs(lambda block: matrix @ block, dim, min(count, dim))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][: len(values)], atol=1e-12)
    assert np.abs(matrix @ axes - axes * values).max() < 1e-12
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)


def test_whitening_equals_a_direct_solution(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(500, 6)) * [5, 4, 3, 2, 1, 0.5]
    odd = [row for row in ODD if row[0] is not None and row[2] is not None]
    table = whitened_components(vector_table(spark, vectors, np.zeros(500), odd), count=4).orderBy("vec_id", "component").toPandas()
    x = np.floor(vectors * 64).astype(int) + 1_000_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / 500)
    white = (centred @ axes[:, ::-1][:, :4]) / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(table.whitened.to_numpy().reshape(-1, 4)), np.abs(white), atol=1e-9)
    assert (table.deviation[::4].to_numpy() == ((500 * x - x.sum(0)) ** 2).sum(1)).all()
    assert np.allclose(table.explained[:4], values[::-1][:4] / values.sum()) and table.identity_error.max() < 1e-9


def test_whitening_without_variance(spark):
    same = vector_table(spark, np.ones((5, 3)), np.zeros(5), [])
    assert whitened_components(same).count() == whitened_components(same.where("false")).count() == 0


#: Made-up chat turns for these tests, with template marks inside the texts.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "<|endoftext|>assistant<|endoftext|>  <s\\> \\"),
    (2, 0, "assistant", " é🙂\n\n"),
    (2, 0, "assistant", " é🙂\n\n"),
    (2, None, None, None),
    (2, 5, "system", ""),
    (2, 5000, "assistant", "far on"),
    (None, 3, "assistant", "no id"),
    (3, 1, "assistant", "word " * 1_000_000),
    (3, 2, "assistant", ""),
    (3, 3, "user<s>", "end"),
]


def test_chats_read_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    table = spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id long, turn long, role string, text string, section string, part int")
    chats = format_chats(table, path)
    tokenizer, rows = Tokenizer.from_file(path), chats.collect()
    assert len(rows) == 6  # turn 5000 and the turns after four million characters have rows of their own
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert tokenizer.decode(ids, skip_special_tokens=False) == row.text
        learnt = [unescape(tokenizer.decode(ids[r.token : r.token_end])) for r in row.loss]
        assert learnt == [text for role, text in read_turns(row.text) if role == "assistant" and text]
    turns = defaultdict(list)
    for conversation, turn, role, text in TURNS:
        turns[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    got = {r.conv_id: r for r in chat_digests(chats).collect()}
    assert set(got) == set(turns)
    for key, said in turns.items():
        learnt = "".join(text for *_, role, text in sorted(said) if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(said))
        assert got[key].turns_sha256 == sha256(whole.encode()).hexdigest() and got[key].n_turns == len(said)
        assert got[key].loss_sha256 == sha256(learnt.encode()).hexdigest() and got[key].loss_chars == len(learnt)
    assert chat_digests(format_chats(table.where("false"), path)).count() == 0


@pytest.mark.parametrize("text", ["</s>", "</s\\>", "<s\\\\><s>", "\\</s>\\", "[/INST][INST\\]<<SYS>><</SYS>>", "<|im_start|\\>"])
def test_escapes_are_reversible(text):
    assert unescape(escape(text)) == text and "</s>" not in escape(text)

"""Text operators against brute force on small rows, with nulls, blanks, repeats and clashing columns."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tambo.llm.bpe import encode_and_decode
from tambo.llm.html_text import common_lines, extract_main_text, text_blocks
from tambo.llm.mixing import mix_sources
from tambo.llm.near_duplicates import near_duplicates, without_near_duplicates
from tambo.llm.passages import repeated_passages, without_passages
from tambo.llm.quality_rules import clean_lines
from tambo.llm.tokens import token_counts

SCHEMA = "doc_id long, text string, source string, id string, n_tokens string, doc long"
WORDS = [f"w{i}é" if i % 9 == 0 else f"word{i}" for i in range(3000)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts, first=0):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}", "x", "y", 7) for i, t in enumerate(texts, first)], SCHEMA)


ODD = [None, "", "  \n\t ", "a", "a  b\n\n c ", " 's don't\x1c I'LL", "é́  x ", "<|endoftext|>a<|endoftext|>", "z" * 5000]


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    noise = ["".join(rng.choices("ab \n\t'sé1.\x1f🙂", k=60)) for _ in range(200)]
    return ODD + noise + [prose(400, 1), prose(400, 1), prose(30000, 2)]


def test_token_counts_equal_the_tokenizer(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path).encode_batch([t or "" for t in odd_texts], add_special_tokens=False)
    rows = sorted(token_counts(table(spark, odd_texts), path).collect())
    assert [r.n_tokens for r in rows] == [len(e) for e in known]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in odd_texts]
    assert [r.over_limit for r in rows] == [len(e) > 2048 for e in known]
    assert token_counts(table(spark, []), path).count() == 0


def test_bpe_equals_the_tokenizer(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for row in encode_and_decode(table(spark, odd_texts), path).collect():
        ids = tokenizer.encode(odd_texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_quality_rule_counts(spark, odd_texts):
    twice = prose(12, 4)
    texts = [*odd_texts, f"{twice} x {twice} y {twice}", "a line.\nb\na line.\n \n ", "one two three " * 30]
    for row in clean_lines(table(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = [w for w in re.split(r"[ \t-\r]+", text) if w]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_repeat_words == len(inside) and row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_line_rules_drop_bad_lines_and_then_documents(spark):
    good = "\n".join(prose(12, i) + "." for i in range(6))
    menu = "Home | News | Sport | Weather | Contact | About | Help"
    texts = [f"{menu}\n{good}\nAll rights reserved.", "\n".join([menu] * 3 + [f"{i} | b | c | d | e | f" for i in range(9)])]
    rows = sorted(clean_lines(table(spark, texts)).collect())
    assert rows[0].kept and rows[0].clean_text == good
    assert not rows[1].kept


def test_mixing_reaches_the_target_weights(spark):
    docs = spark.createDataFrame([(i, "t" * 10, "a" if i % 10 else None) for i in range(6000)], "doc_id long, text string, source string")
    mixed = mix_sources(docs, size=1.0).cache()
    shares = {r.source: r["count"] / 6000 for r in mixed.groupBy("source").count().collect()}
    assert abs(shares["a"] - 0.5) < 0.05 and abs(shares[None] - 0.5) < 0.05
    assert sorted(mixed.collect(), key=str) == sorted(mix_sources(docs, size=1.0).collect(), key=str)
    assert {r.source for r in mix_sources(docs, {"a": 2.0}).select("source").distinct().collect()} == {"a"}
    large = mix_sources(docs.where("doc_id < 40"), size=50.0).count()  # means far above one draw's
    assert abs(large - 2000) < 250
    assert mix_sources(docs.where("false")).count() == 0


def sets_of(texts):
    out = []
    for text in texts:
        words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        out.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()})
    return out


def test_near_duplicates_equal_all_pairs(spark):
    rng, texts = random.Random(8), list(ODD)
    for group in range(12):
        words = prose(rng.choice([3, 9, 60, 200]), group).split()
        for _ in range(rng.choice([1, 2, 25])):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(copy) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else "  ".join(copy))
    sets, root = sets_of(texts), list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    docs = table(spark, texts)
    rows = sorted(near_duplicates(docs).collect())
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), find(i)) for i, s in enumerate(sets)]
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {find(i) for i in range(len(texts))}


def test_repeated_passages_are_found_and_cut(spark):
    passage = prose(60, 99).split()
    texts = []
    for i in range(30):
        own = list(passage)
        if i % 3 == 1:
            own[20] = "changed"
            del own[40]
        texts.append(" ".join([*prose(20 + 7 * i, 100 + i).split(), *(own if i % 2 == 0 else []), *prose(50, 200 + i).split()]))
    docs = table(spark, [*texts, None, ""])
    found = repeated_passages(docs)
    rows = sorted(found.collect())
    assert [r.doc_id for r in rows] == list(range(2, 30, 2))
    assert all(r.earlier_id == 0 and r.start == 20 + 7 * r.doc_id and r.n_words >= 59 for r in rows)
    cut = {r.doc_id: r.text for r in without_passages(docs, found).collect()}
    assert len(cut) == 32 and cut[30] is None and cut[31] == ""
    assert cut[0] == texts[0] and cut[1] == texts[1]
    assert cut[6] == " ".join([prose(20 + 42, 106), prose(50, 206)])


def test_page_texts(spark):
    page = (
        '<html><head><title>t</title><script>"<p>no</p>"</script></head><body><nav><a>Home</a></nav>'
        '<div class="ad">Buy</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>\n line<br>goes on<p>{}</article>'
        '<div id="comments"><p>me too</p></div><footer>&copy; site</footer>'
    )
    plain = "<body><div>Site name</div><p>{}</p><div>Imprint</div>"
    pages = [
        (1, "http://a.org/x/1", page.format("Second")), (2, "http://a.org/x/2", page.format("Second")),
        (3, "http://b.org/1", plain.format("Own text")), (4, "http://b.org/2?q", plain.format("Other text")),
        (5, None, None), (6, "http://c.org", ""), (7, "http://d.org", "no markup"),
    ]  # made-up pages
    rows = sorted(extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect())
    article = "Title & more\n\nFirst bold line goes on\n\nSecond"
    assert [r.text for r in rows] == [article, article, "Own text", "Other text", "", "", "no markup"]
    assert [r.n_chars for r in rows] == [len(r.text) for r in rows]


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(200):
        a, b = (rng.choices("abcd", k=rng.randint(0, 9)) for _ in range(2))
        length = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                length[i + 1, j + 1] = length[i, j] + 1 if x == y else max(length[i, j + 1], length[i + 1, j])
        assert len(common_lines(a, b)) == length[-1, -1]


def test_unclosed_markup_does_not_stop_the_parser():
    assert text_blocks("<p>a<script>never closed") == [("a", False)]
    assert text_blocks("<!-- open") == []


def test_a_passage_in_very_many_documents_is_found_in_each(spark):
    passage = prose(60, 98)
    docs = table(spark, [f"{prose(30, 1000 + i)} {passage} {prose(30, 2000 + i)}" for i in range(240)]).repartition(5)
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert sorted(found) == list(range(1, 240))  # all but the first
    assert all(r.start <= 32 and r.end >= 88 and r.earlier_id < r.doc_id for r in found.values())


def test_page_texts_do_not_depend_on_partitions(spark):
    # Made-up pages of one host: the imprint carries no mark of being furniture, so only the comparison removes it.
    page = "<body><div>Site of {0} pages</div><article><p>Text {1}</p></article><div>Own note {1}</div><div>Imprint of the site</div>"
    rows = [(i, f"http://a.org/{i % 7}/{i}", page.format(1300, i)) for i in range(1300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = [sorted(extract_main_text(pages.repartition(n)).collect()) for n in (1, 40)]
    assert found[0] == found[1] and len(found[0]) == 1300
    assert all(r.text == f"Text {r.page_id}\n\nOwn note {r.page_id}" for r in found[0])
    alone = extract_main_text(pages.where("page_id = 5")).collect()
    assert alone[0].text == "Text 5"
    clash = pages.selectExpr("*", "1 AS host", "2 AS section", "3 AS key", "4 AS text")
    assert extract_main_text(clash).count() == 1300 and extract_main_text(pages.where("false")).count() == 0


def test_alternating_texts_keep_their_own_words(spark):
    texts, own = [], []
    for i, (shared, lone) in enumerate([(14, 10), (10, 14)] * 10):
        common = [prose(shared, 700 + 10 * i + k) for k in range(8)]
        for copy in range(2):
            mine = [prose(lone, 90_000 + 100 * i + 10 * copy + k) for k in range(8)]
            texts.append(" ".join(f"{a} {b}" for a, b in zip(common, mine)))
            own.append(mine)
    docs = table(spark, texts)
    cut = {r.doc_id: r.text for r in without_passages(docs, repeated_passages(docs)).collect()}
    assert all(part in cut[i] for i, parts in enumerate(own) for part in parts)


def test_passages_cover_long_common_runs_and_nothing_else(spark):
    rng, texts = random.Random(31), []
    blocks = [prose(rng.choice([12, 30, 50, 90]), 300 + i) for i in range(14)]
    for i in range(60):
        texts.append(" ".join(x for k in range(4) for x in (prose(rng.randint(5, 60), 5000 + 10 * i + k), rng.choice(blocks))))
    docs = table(spark, texts)
    spans = {}
    for r in repeated_passages(docs).collect():
        spans.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    seen = set()  # eight words in a row of the texts before
    for i, text in enumerate(texts):
        words = text.split()
        runs = [tuple(words[k : k + 8]) in seen for k in range(len(words) - 7)]
        common = [any(runs[max(0, k - 7) : k + 1]) for k in range(len(words))]
        cut = [k in spans.get(i, ()) for k in range(len(words))]
        start = 0
        for k in range(1, len(words) + 1):
            if k == len(words) or common[k] != common[start]:
                if common[start] and k - start >= 50:
                    assert all(cut[start:k])
                if not common[start] and k - start > 2:
                    assert not any(cut[start + 1 : k - 1])
                start = k
        seen |= {tuple(words[k : k + 8]) for k in range(len(words) - 7)}


def test_rows_with_one_id_lose_their_own_passages(spark):
    passage = prose(80, 5)
    texts = [(1, passage), (2, f"{prose(400, 6)} {passage}"), (2, "short"), (2, f"{passage} end"), (None, passage), (3, None)]
    docs = spark.createDataFrame([(*t, 1, 2) for t in texts], "doc_id long, text string, cuts int, key int")
    cut = without_passages(docs, repeated_passages(docs))
    assert cut.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in cut.collect()) == sorted(
        [(1, passage), (2, prose(400, 6)), (2, "short"), (2, " end"), (0, passage), (3, "")])
    assert repeated_passages(docs.where("false")).count() == 0


def test_mixing_keeps_columns_of_any_name(spark):
    rows = [(i, "text", "a", f"s{i}", f"k{i}", i, -i) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _source string, _key string, _row int, _copies int")
    mixed = mix_sources(docs, copy_column=None)
    assert mixed.columns == docs.columns
    assert all((r["_source"], r["_key"], r["_row"], r["_copies"]) == (f"s{r.doc_id}", f"k{r.doc_id}", r.doc_id, -r.doc_id) for r in mixed.collect())


def test_memories_are_bounded_by_the_size_of_their_texts(monkeypatch):
    from tambo.llm import bpe, tokens

    monkeypatch.setattr(bpe, "REMEMBERED", 10_000)
    memory = bpe.Memory()
    for i in range(50):
        memory[f"{i}" * 500] = b""
    assert len(memory) < 10
    monkeypatch.setattr(tokens, "REMEMBERED", 10_000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        lengths = tokens.WordLengths(file.read())
    for i in range(50):
        lengths.total(f"{i}".encode() * 1000)
    assert len(lengths) < 20


def test_short_and_long_pieces_merge_alike(monkeypatch):
    import random

    from tambo.llm import bpe

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    draw = random.Random(3)
    pieces = [b"a", b"aaaaaaa", b"\xc3\xb1\xc3\xb1", *(bytes(draw.choices(b" aeinorst", k=draw.randint(2, bpe.SHORT))) for _ in range(3000))]
    short = [vocabulary.merge(p) for p in pieces]
    monkeypatch.setattr(bpe, "SHORT", 0)
    assert short == [vocabulary.merge(p) for p in pieces]

"""Chat transcripts as token ids with a loss mask on the assistant's words.

Whole conversations are rendered with a template and encoded once. The offsets
of the tokens tell which of them lie in an assistant's text: spans and tokens
are both in order, so a binary search finds a span's first and last token. The
template puts the tokenizer's own special token on both sides of every text. No
token can then reach across the edge of a text.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tambo.llm.tokens import text_batches

#: Stands after every role and after every text.
EDGE = "<|endoftext|>"
#: Strings that chat templates use as marks. None of them is left as it is in a rendered role or text.
CONTROL = ["<|endoftext|>", "<|startoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
MARK = re.compile("|".join(rf"(?<={re.escape(c[:-1])})\\*(?={re.escape(c[-1])})" for c in CONTROL))
#: Turn numbers that one output row covers, and characters after which it ends early.
SECTION, PART = 1024, 1 << 22
LOSS = "array<struct<token:int,token_end:int,start:int,end:int>>"


def escape(text: str) -> str:
    r"""Put one more backslash before the last character of every control string: ``</s>`` becomes ``</s\>``."""
    return MARK.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return MARK.sub(lambda found: found[0][1:], text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation, as they were before."""
    parts = [unescape(p) for p in text.split(EDGE)[:-1]]
    return list(zip(parts[::2], parts[1::2]))


@lru_cache(maxsize=1)
def tokenizer_of(vocabulary: str):
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def masked_tokens(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """First token, token after the last, and the characters they cover, for every span that holds a token."""
    runs, low = [], 0
    for start, end in spans:
        first = bisect_right(offsets, start, lo=low, key=itemgetter(1))
        low = bisect_left(offsets, end, lo=first, key=itemgetter(0))
        if low > first:
            runs.append((first, low, offsets[first][0], offsets[low - 1][1]))
    return runs


def format_chats(
    turns: DataFrame,
    vocabulary: str,
    learn_role: str = "assistant",
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Rendered text, token ids and loss mask of every conversation.

    ``vocabulary`` is the path of a tokenizer file with the special token
    ``<|endoftext|>``. Returns the conversation's id, ``section``, ``part``,
    ``n_turns``, ``text``, ``token_ids`` (little-endian unsigned 32-bit integers)
    and ``loss``: runs of tokens to learn from, with the characters of ``text``
    that they cover.

    A conversation is one row unless it has turn numbers of 1,024 or more, or
    over four million characters. It then has several rows, in order of
    ``section`` and ``part``, so that several tasks share a very long one. Rows
    with equal turn numbers follow each other by role and text, and a repeated
    row is one more turn. Null turn numbers come just before 0, null roles and texts
    are empty, and rows without an id form one conversation. An empty table
    gives an empty result.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = turns.sparkSession.sparkContext.broadcast(file.read())
    rows = turns.select(
        turns[id_column].alias("id"),
        F.coalesce(F.floor(turns[turn_column] / SECTION), F.lit(0)).cast("long").alias("section"),
        F.coalesce(turns[role_column], F.lit("")).alias("role"),
        F.coalesce(turns[text_column], F.lit("")).alias("text"),
        turns[turn_column].alias("turn"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    names = [id_column, "section", "part", "n_turns", "text", "token_ids", "loss"]

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Id, section, part, rendered pieces and spans to learn from, one conversation after the other."""
        key, part, pieces, spans, at = None, 0, [], [], 0
        for batch in text_batches(batches, column=3):
            for *this, role, text in zip(*(c.to_pylist() for c in batch.columns[:4])):
                if pieces and (this != key or at > PART):
                    yield *key, part, pieces, spans
                    part, pieces, spans, at = part + 1 if this == key else 0, [], [], 0
                key = this
                head, body = escape(role) + EDGE, escape(text)
                if role == learn_role:
                    spans.append((at + len(head), at + len(head) + len(body)))
                pieces.append(head + body + EDGE)
                at += len(pieces[-1])
        if pieces:
            yield *key, part, pieces, spans

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, waiting, size = tokenizer_of(shared.value), [], 0

        def coded() -> pa.RecordBatch:
            texts = ["".join(pieces) for *_, pieces, _ in waiting]
            out = []
            for (key, section, part, pieces, spans), text, e in zip(waiting, texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
                runs = [dict(zip(("token", "token_end", "start", "end"), run)) for run in masked_tokens(e.offsets, spans)]
                out.append((key, section, part, len(pieces), text, np.array(e.ids, "<u4").tobytes(), runs))
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

        def noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kinds[0] = batch.column(0).type
                yield batch

        run = pa.list_(pa.struct([(n, pa.int32()) for n in ("token", "token_end", "start", "end")]))
        kinds = [pa.null(), pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.binary(), run]
        for conversation in conversations(noted(batches)):
            waiting.append(conversation)
            size += sum(map(len, conversation[3]))
            if size > 1 << 19:
                yield coded()
                waiting, size = [], 0
        if waiting:
            yield coded()

    ordered = rows.repartition("id", "section").sortWithinPartitions("id", "section", "turn", "role", "text")
    schema = f"`{id_column}` {id_type}, section long, part int, n_turns long, text string, token_ids binary, loss {LOSS}"
    return ordered.mapInArrow(encode, schema)


def chat_digests(chats: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What can be read back from formatted conversations, to compare it with their source.

    Returns per conversation ``n_turns``, ``turns_sha256`` (over role, line
    feed, text and line feed of every turn), ``loss_chars`` and ``loss_sha256``
    (over the text that the loss mask covers) and ``formatted_chars``. A task
    reads a conversation's rows one after the other and keeps only the digests.
    """
    id_type = chats.schema[id_column].dataType.simpleString()
    names = [id_column, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = turns = None  # ``turns`` is None until the first row
        for batch in text_batches(batches, column=1):
            out = []
            for this, text, loss in zip(*(c.to_pylist() for c in batch.columns[:3])):
                if turns is None or this != key:
                    if turns is not None:
                        out.append((key, n_turns, turns.hexdigest(), n_loss, learnt.hexdigest(), n_chars))
                    key, turns, learnt, n_turns, n_loss, n_chars = this, sha256(), sha256(), 0, 0, 0
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for run in loss:
                    said = unescape(text[run["start"] : run["end"]])
                    learnt.update(said.encode())
                    n_loss += len(said)
                n_chars += len(text)
            kinds = [batch.column(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
        if turns is not None:
            last = (key, n_turns, turns.hexdigest(), n_loss, learnt.hexdigest(), n_chars)
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(last, kinds)], names)

    rows = chats.select(id_column, "text", "loss", "section", "part")
    ordered = rows.repartition(id_column).sortWithinPartitions(id_column, "section", "part")
    schema = f"`{id_column}` {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.mapInArrow(digest, schema)

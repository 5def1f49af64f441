"""Token counts of whole texts with a vocabulary that drops white space.

Such a vocabulary never joins characters across white space, so every run of
ASCII white space is a safe place to split a text. A task splits its texts
there, encodes each word it has not met yet in batches of about equal bytes,
keeps only the lengths, and adds them up. A long text needs no more memory
than its words, and a word without white space stays whole however long it is.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of new words that go into one call of the tokenizer.
BATCH_BYTES = 1 << 18
#: Bytes of words (and 100 for each entry) that a task remembers; beyond it the memory starts anew.
REMEMBERED = 80 << 20


class WordLengths(dict):
    """Number of tokens by word (UTF-8 bytes), filled by batch encoding."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.held = 0

    def learn(self, words: list[bytes]) -> None:
        batch: list[bytes] = []
        size = 0
        for word in words:
            batch.append(word)
            size += len(word)
            if size >= BATCH_BYTES:
                self._encode(batch)
                batch, size = [], 0
        if batch:
            self._encode(batch)

    def _encode(self, words: list[bytes]) -> None:
        coded = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self.update(zip(words, map(len, coded)))
        self.held += sum(map(len, words)) + 100 * len(words)

    def total(self, text: bytes) -> int:
        words = text.split()
        try:
            return sum(map(self.__getitem__, words))
        except KeyError:
            if self.held > REMEMBERED:
                self.clear()
                self.held = 0
            self.learn([w for w in set(words) if w not in self])
            return sum(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_lengths(vocabulary: str) -> WordLengths:
    """One per Python worker, so that later tasks find the words of earlier ones."""
    return WordLengths(vocabulary)


def text_batches(batches: Iterable[pa.RecordBatch], column: int = 1, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``size`` bytes of text each."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = total = 0
        for i, n in enumerate(lengths.tolist()):
            total += n
            if total >= size:
                yield batch.slice(start, i + 1 - start)
                start, total = i + 1, 0
        if start < len(lengths):
            yield batch.slice(start)


def token_counts(
    docs: DataFrame, vocabulary: str, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``vocabulary`` is the path of a tokenizer file whose pre-tokenizer drops
    white space. Counts exclude begin and end tokens; a special token's string
    inside a text counts as that token. A null text counts as empty (0 bytes,
    0 tokens). Repeated rows each give a row; a null id stays null; an empty
    table gives an empty result.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = word_lengths(shared.value)
        for batch in text_batches(batches):
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            n_bytes = pa.array(map(len, texts), pa.int64())
            n_tokens = pa.array(map(lengths.total, texts), pa.int64())
            over = pc.greater(n_tokens, limit)
            names = [id_column, "n_bytes", "n_tokens", "over_limit"]
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens, over], names)

    return rows.mapInArrow(count, f"`{id_column}` {id_type}, n_bytes long, n_tokens long, over_limit boolean")

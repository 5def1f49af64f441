"""Byte-level byte-pair encoding and decoding.

A piece of text starts as a doubly linked list of byte symbols. A priority
queue holds the merge rank of every neighbouring pair; the lowest rank (the
leftmost on ties) merges first, entries whose pair has changed meanwhile are
skipped, and the two new neighbouring pairs join the queue. A short piece needs
no queue: its lowest rank is looked up before every merge. Decoding
concatenates the vocabulary's strings.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tambo.llm.tokens import text_batches

#: How the vocabulary's texts are cut before merging (white space as Unicode defines it).
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?![^\p{White_Space}])|\p{White_Space}+"
)
EDGE_SPACE = regex.compile(r"^\p{White_Space}|\p{White_Space}$")
#: Bytes, about, that a task's memory of pieces and that of words may take; beyond it the memory starts anew.
REMEMBERED = 150 << 20
#: Pieces up to this many bytes are searched anew for every merge, which is faster than a queue.
SHORT = 32
#: Stands for the rank of a pair that doesn't merge; higher than any rank.
NO_RANK = 1 << 31


class Memory(dict):
    """Results by text, forgotten all at once when their texts have grown too large."""

    held = 0

    def __setitem__(self, text: str, value: bytes | None) -> None:
        if self.held > REMEMBERED:
            self.clear()
            self.held = 0
        self.held += 5 * len(text) + 220  # the text, its ids and the entry itself
        super().__setitem__(text, value)


def byte_symbols() -> dict[str, int]:
    """Byte by printable character: printable Latin-1 stands for itself, the rest follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Encoder and decoder of one byte-level vocabulary file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        ids = spec["model"]["vocab"]
        symbols = byte_symbols()
        self.start = [0] * 256
        for char, byte in symbols.items():
            self.start[byte] = ids[char]
        self.rank: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.rank[ids[left] << 32 | ids[right]] = rank
            self.merged.append(ids[left + right])
        self.first = [self.rank.get(a << 32 | b, NO_RANK) for a in self.start for b in self.start]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.strings = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.strings[i] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode()
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self.pieces = Memory()
        self.known = Memory()

    def merge_short(self, piece: bytes) -> list[int]:
        """Token ids of a short piece."""
        rank, merged, first = self.rank.get, self.merged, self.first
        ids = [self.start[b] for b in piece]
        now = [first[a << 8 | b] for a, b in zip(piece, piece[1:])]  # rank of the pair that starts at each symbol
        while now and (r := min(now)) != NO_RANK:
            i = now.index(r)
            ids[i] = new = merged[r]
            del ids[i + 1], now[i]
            if i < len(now):
                now[i] = rank(new << 32 | ids[i + 1], NO_RANK)
            if i:
                now[i - 1] = rank(ids[i - 1] << 32 | new, NO_RANK)
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if len(piece) <= SHORT:
            return self.merge_short(piece)
        rank, merged, first = self.rank, self.merged, self.first
        ids = [self.start[b] for b in piece]
        n = len(ids)
        now = [first[a << 8 | b] for a, b in zip(piece, piece[1:])]  # rank of the pair that starts at each symbol
        queue = [r << 32 | i for i, r in enumerate(now) if r != NO_RANK]
        if not queue:
            return ids
        heapq.heapify(queue)
        now.append(-1)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            entry = heapq.heappop(queue)
            r, i = entry >> 32, entry & 0xFFFFFFFF
            if now[i] != r:
                continue  # stale: one of the two symbols has merged with another
            j = after[i]
            ids[i] = new = merged[r]
            ids[j] = now[j] = -1
            after[i] = k = after[j]
            now[i] = -1
            if k < n:
                before[k] = i
                r = rank.get(new << 32 | ids[k])
                if r is not None:
                    now[i] = r
                    heapq.heappush(queue, r << 32 | i)
            h = before[i]
            if h >= 0:
                now[h] = r = rank.get(ids[h] << 32 | new, -1)
                if r >= 0:
                    heapq.heappush(queue, r << 32 | h)
        return [i for i in ids if i >= 0]

    def _piece(self, piece: str) -> bytes:
        self.pieces[piece] = out = array("I", self.merge(piece.encode())).tobytes()
        return out

    def _packed(self, text: str) -> bytes:
        """Ids of a text without special tokens, as little-endian unsigned 32-bit integers."""
        pieces = self.pieces
        return b"".join(pieces[p] if p in pieces else self._piece(p) for p in PIECES.findall(text))

    def _once(self, text: str) -> bytes:
        """Ids of a text that is remembered as a whole, so its pieces are not."""
        return b"".join(array("I", self.merge(p.encode())).tobytes() for p in PIECES.findall(text))

    def _word(self, word: str) -> bytes | None:
        """Ids of a space and a word; None if white space at the word's edge could join the next space."""
        self.known[word] = out = None if not word or EDGE_SPACE.search(word) else self._once(" " + word)
        return out

    def _plain(self, text: str) -> bytes:
        """A single space between words always goes to the word after it, so words can be encoded one by one."""
        if not text:
            return b""
        first, *words = text.split(" ")
        known = self.known
        parts = [known[w] if w in known else self._word(w) for w in words]
        if None in parts or not first or EDGE_SPACE.search(first):
            return self._packed(text)
        return self._packed(first) + b"".join(parts)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out, at = [], 0
        for found in self.specials.finditer(text):
            out += [self._plain(text[at : found.start()]), self.special[found[0]].to_bytes(4, "little")]
            at = found.end()
        return b"".join([*out, self._plain(text[at:])])

    def decode(self, packed: bytes) -> str:
        return b"".join(map(self.strings.__getitem__, memoryview(packed).cast("I"))).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def vocabulary_of(definition: str) -> Vocabulary:
    """One per Python worker, so that later tasks find the pieces of earlier ones."""
    return Vocabulary(definition)


def encode_and_decode(
    docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token ids of every whole text, and the text that those ids decode to.

    Returns the id, ``token_ids`` (binary: little-endian unsigned 32-bit
    integers) and ``decoded``. ``vocabulary`` is the path of a byte-level BPE
    file. A special token's string inside a text becomes that token. A null text counts as empty and gives no ids and an
    empty text. Repeated rows each give a row; a null id stays null; an empty
    table gives an empty result.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary_of(shared.value)
        for batch in text_batches(batches):
            packed = [vocab.encode(t or "") for t in batch.column(1).to_pylist()]
            decoded = pa.array(map(vocab.decode, packed), pa.string())
            names = [id_column, "token_ids", "decoded"]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary()), decoded], names)

    return rows.mapInArrow(code, f"`{id_column}` {id_type}, token_ids binary, decoded string")

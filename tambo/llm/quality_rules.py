"""Line-first cleaning: drop bad lines, then documents that lose too much text.

All rules are column expressions. Each line is judged alone: does punctuation
or other symbols crowd out its letters, is it a row of navigation links, does
it hold boilerplate. Lines that fail go; a document is rejected if it lost more
than ``max_lost`` of its characters, or if the document-wide base rules fail
(too few words, or too many words inside repeated passages).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Characters that prose uses sparingly.
CROWDING = "#*$%&<>!{}[]\\^~=+_@"
LINK_GAPS = "|»›·•>"
#: Phrases of licences, notices and page furniture.
BOILERPLATE = (
    r"(?i)all rights reserved|licensed under|terms of (?:use|service)|privacy policy|cookie policy|"
    r"we use cookies|accept cookies|enable javascript|subscribe to our newsletter|powered by wordpress"
)
WINDOW = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, even where ``body`` uses it inside loops."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def count_of(text: Column, characters: str) -> Column:
    """How many of ``characters`` a text has."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """Words that stand in an eight-word window which the text has twice or more.

    Windows are compared by 64-bit hashes. Sorting brings equal ones together,
    so the work grows as n log n with the length of the text.
    """

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(p: Column) -> Column:
            twice = F.filter(
                p,
                lambda e, i: F.coalesce(F.get(p, i + 1)["h"] == e["h"], F.lit(False))
                | F.coalesce((i > 0) & (F.get(p, i - 1)["h"] == e["h"]), F.lit(False)),
            )
            return F.sort_array(F.transform(twice, lambda e: e["i"]))

        def width(s: Column) -> Column:
            steps = F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return let(let(placed, starts), width)

    def in_windows(hashes: Column) -> Column:
        firsts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return F.transform(firsts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    windows = let(F.transform(words, lambda w: F.xxhash64(w)), in_windows)
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules."""
    crowded = count_of(line, CROWDING) * 10 > F.length(line)
    gaps = count_of(line, LINK_GAPS)
    navigation = (gaps >= 3) & (gaps * 20 > F.length(line))
    return ~(crowded | navigation | line.rlike(BOILERPLATE))


def clean_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_lost: float = 0.4
) -> DataFrame:
    """Counts, verdicts and the cleaned text of every whole document.

    Returns the id, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words``, ``base_failed``, ``kept`` and ``clean_text``. A
    null text has no words and null ``clean_text``; texts without words fail
    the base rules. Repeated rows each give a row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    split = rows.select("id", "text", F.array_remove(F.split(text, WORD_GAP), "").alias("words"), lines.alias("lines"))
    counted = split.select(
        "id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.filter("lines", good_line).alias("good"),
        F.aggregate("lines", F.lit(0), lambda n, x: n + F.length(x)).alias("before"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    after = F.aggregate("good", F.lit(0), lambda n, x: n + F.length(x))
    return counted.select(
        F.col("id").alias(id_column),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (after >= (1 - max_lost) * F.col("before"))).alias("kept"),
        F.when(F.col("text").isNotNull(), F.array_join("good", "\n")).alias("clean_text"),
    )

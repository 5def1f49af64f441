"""Parser for the semicolon-separated weekly summary files.

Each file line arrives as a row ``(file_name, line_no, line)``. Lines are
cleaned (byte-order mark, trailing carriage return), header and empty lines
are skipped, and every other line either parses into typed fields or goes to
quarantine with its file name, line number and reason. Parsing is pure Column
expressions, so it runs in codegen on every partition.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_PREFIX = "semana;"
FIELDS = ["week", "company", "volume", "first_date", "last_date", "producers", "event_flag"]


def _date(c: Column) -> Column:
    iso = F.try_to_date(c, "yyyy-MM-dd")
    dmy = F.try_to_date(c, "dd/MM/yyyy")
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), iso).when(c.rlike(r"^\d{2}/\d{2}/\d{4}$"), dmy)


def _count(c: Column) -> Column:
    digits = F.regexp_replace(c, r"\.", "")
    return F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("bigint"))


def scan_lines(lines: DataFrame) -> DataFrame:
    """Typed weekly rows plus ``reason`` (null when the line parsed)."""
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r$", "")
    rows = lines.select("file_name", "line_no", text.alias("_text")).where(
        (F.col("_text") != "") & ~F.startswith(F.col("_text"), F.lit(HEADER_PREFIX))
    )
    parts = F.split(F.col("_text"), ";", -1)

    def part(i: int) -> Column:
        return F.get(parts, i)

    parsed = rows.select(
        "file_name", "line_no", "_text",
        F.size(parts).alias("_fields"),
        _date(part(0)).alias("week"),
        part(1).alias("company"),
        _count(part(2)).alias("volume"),
        _date(part(3)).alias("first_date"),
        _date(part(4)).alias("last_date"),
        part(5).try_cast("int").alias("producers"),
        part(6).try_cast("int").alias("event_flag"),
    )
    bad_field = F.lit(False)
    for f in ["week", "company", "volume", "first_date", "last_date", "producers", "event_flag"]:
        bad_field = bad_field | F.col(f).isNull()
    reason = F.when(F.col("_fields") != 7, "field_count").when(bad_field, "bad_field")
    split = F.when(F.col("file_name").contains("entrenamiento"), "train").otherwise("test")
    return parsed.select(
        "file_name", "line_no", split.alias("split"), *FIELDS, reason.alias("reason"), F.col("_text").alias("text")
    )


def weekly_rows(lines: DataFrame) -> DataFrame:
    """Parsed lines only, in the weekly file layout with a train/test label."""
    return scan_lines(lines).where(F.col("reason").isNull()).select("file_name", "line_no", "split", *FIELDS)


def weekly_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that did not parse, with file name, line number, reason and text."""
    return scan_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "text")


def read_weekly_lines(spark, folder: str, pattern: str = "*.txt") -> DataFrame:
    """Lines ``(file_name, line_no, line)`` of the weekly text files under ``folder``.

    Each file is read whole (they are small summaries) and split on line
    feeds, keeping carriage returns and a byte-order mark for the parser to
    remove; ``line_no`` counts from 1 and ``file_name`` is relative to
    ``folder``. A final empty line after the last line feed is kept, as the
    files carry it.
    """
    files = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
        .text(folder, wholetext=True).select(F.col("_metadata.file_path").alias("_path"), "value")
    )
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:"
    prefix = re.sub(scheme, "", folder.rstrip("/")).lstrip("/") + "/"
    bare = F.regexp_replace(F.regexp_replace(F.col("_path"), scheme, ""), "^/+", "")
    rel = F.when(F.startswith(bare, F.lit(prefix)), F.substring(bare, len(prefix) + 1, 1 << 20)).otherwise(bare)
    return files.select(rel.alias("file_name"), F.posexplode(F.split("value", "\n", -1)).alias("_i", "line")).select(
        "file_name", (F.col("_i") + 1).cast("int").alias("line_no"), "line"
    )

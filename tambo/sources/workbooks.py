"""Parallel decoding of report workbooks (.xlsx) into cells.

Files come from a folder (Spark's ``binaryFile`` source) or from a table with one
row per file, and each file is decoded inside ``mapInPandas`` with the standard
library (an .xlsx is a zip of XML parts). Decoding is per file, so a task holds one workbook at a
time; many files decode in parallel. Output matches the stored cell table:
``(file_path, company_code, sheet, row_idx, col_idx, header, value)`` with
0-based positions, text values as written, and the header of data rows taken
from the header row of the same column. Workbooks may leave empty cells out of the
file; in data rows they come back as cells without a value, since a month with a
blank cell is treated differently from a complete one. A file that is not a whole
workbook (a saved web page, a file cut short) becomes one row with null sheet, row
and column and the file's text as value, so it can be quarantined instead of
failing a load.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.sources.tables import REPORT_CELLS

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
HEADER_ROW = 3
# Built-in number formats that display dates (ECMA-376 numFmtId 14-22, 45-47).
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_REF = re.compile(r"^([A-Z]+)(\d+)$")


def column_index(letters: str) -> int:
    """0-based column index of spreadsheet column letters ('A' is 0)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in root.findall("m:numFmts/m:numFmt", NS):
        code = nf.get("formatCode", "").lower()
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[dmy]", re.sub(r'"[^"]*"|\[[^\]]*\]', "", code)))
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", NS)}
    out = []
    for s in wb.findall("m:sheets/m:sheet", NS):
        t = target[s.get(f"{{{NS['r']}}}id")]
        out.append((s.get("name"), t.lstrip("/") if t.startswith("/") else f"xl/{t}"))
    return out


def _cell_text(c: ET.Element, strings: list[str], date_styles: set[int]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
    v = c.find("m:v", NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if c.get("s") is not None and int(c.get("s")) in date_styles:
        stamp = EXCEL_EPOCH + dt.timedelta(days=float(v.text))
        return stamp.strftime("%Y-%m-%d") if stamp.time() == dt.time(0) else stamp.strftime("%Y-%m-%d %H:%M:%S")
    return v.text


def decode_workbook(data: bytes) -> list[tuple[str, int, int, str | None]]:
    """``(sheet, row_idx, col_idx, value)`` for every cell of every sheet."""
    z = zipfile.ZipFile(io.BytesIO(data))
    strings, date_styles = _shared_strings(z), _date_styles(z)
    out = []
    for name, part in _sheets(z):
        root = ET.fromstring(z.read(part))
        for c in root.iter(f"{{{NS['m']}}}c"):
            m = _REF.match(c.get("r", ""))
            if not m:
                continue
            out.append((name, int(m.group(2)) - 1, column_index(m.group(1)), _cell_text(c, strings, date_styles)))
    return out


def _with_left_out_cells(df: pd.DataFrame, heads: pd.DataFrame) -> pd.DataFrame:
    """Add an empty cell wherever a data row has none under a header.

    Rows of a single cell are footnotes and stay as they are.
    """
    size = df[df["row_idx"] > HEADER_ROW].groupby(["sheet", "row_idx"]).size()
    rows = size[size > 1].index.to_frame(index=False)
    grid = rows.merge(heads.loc[heads["header"].notna(), ["sheet", "col_idx"]], on="sheet")
    return df.merge(grid, on=["sheet", "row_idx", "col_idx"], how="outer")


def _rows_of_file(rel_path: str, data: bytes) -> pd.DataFrame:
    parts = rel_path.split("/")
    company = parts[-2] if len(parts) >= 2 else None
    try:
        cells = decode_workbook(data)
    except (zipfile.BadZipFile, zlib.error, EOFError, KeyError, IndexError, ValueError, RuntimeError, ET.ParseError):
        return pd.DataFrame({"file_path": [rel_path], "company_code": [company], "sheet": [None], "row_idx": [None],
                             "col_idx": [None], "header": [None], "value": [data.decode("utf-8", errors="replace")]})
    df = pd.DataFrame(cells, columns=["sheet", "row_idx", "col_idx", "value"])
    heads = df[df["row_idx"] == HEADER_ROW][["sheet", "col_idx", "value"]].rename(columns={"value": "header"})
    df = _with_left_out_cells(df, heads).merge(heads, on=["sheet", "col_idx"], how="left")
    df.loc[df["row_idx"] <= HEADER_ROW, "header"] = None
    df.insert(0, "company_code", company)
    df.insert(0, "file_path", rel_path)
    df = df[[f.name for f in REPORT_CELLS.fields]].astype({"header": object, "value": object})
    return df.where(df.notna(), None)


def decode_files(files: DataFrame) -> DataFrame:
    """Cells of every file in a table of ``file_path`` and ``content`` (the bytes, null for an empty file)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["file_path"], pdf["content"]):
                out = _rows_of_file(path, bytes(content or b""))
                yield out.astype({"row_idx": "Int32", "col_idx": "Int32"})

    return files.select("file_path", "content").mapInPandas(run, REPORT_CELLS)


def scan_workbooks(spark: SparkSession, root: str, pattern: str = "*.xlsx") -> DataFrame:
    """Decode every workbook under ``root`` into cells (file paths relative to ``root``)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(root)
    scheme = r"^([A-Za-z][A-Za-z0-9+.-]*:)?/*"
    prefix = re.sub(scheme, "", root.rstrip("/"))
    bare = F.regexp_replace("path", scheme, "")
    inside = F.ltrim(F.substring(bare, F.lit(len(prefix) + 1), F.length(bare)), F.lit("/"))
    return decode_files(files.select(F.when(F.startswith(bare, F.lit(prefix)), inside).otherwise(bare).alias("file_path"), "content"))

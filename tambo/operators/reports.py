"""Monthly report workbooks: validation, unpivot, crosswalk and loading.

Workbooks arrive decoded into cells ``(file_path, company_code, sheet,
row_idx, col_idx, header, value)``. Rows 0-2 are titles, row 3 holds headers
and column 0 is an empty spacer. The volume sheet has one column per month,
the price sheet one column per area; both become long rows here.

Each row of a sheet is rebuilt with a window over ``(file_path, row_idx)``,
which is bounded by the sheet's width, so no step groups a whole file or
company into one task. Joins with the crosswalk and the file status are left to
Spark, which broadcasts a side once it knows that its size allows it.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tambo.functions.columns import is_decimal_text

# Sheet names as the companies publish them (the volume sheet ends in a space).
VOLUME_SHEET = "VOLUMEN REGIONAL Y DEPTAL "
PRICE_SHEET = "PRECIO ($) TOTAL DEP"
# "Not available" marker in report cells.
NOT_AVAILABLE = "nd"
HEADER_ROW = 3

FACT_ORDER = ["company_code", "region", "period", "volume", "area_name", "area_code", "price"]


def file_name(path: str | Column = "file_path") -> Column:
    """Last path component of a file path."""
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"([^/]*)$", 1)


def file_company() -> Column:
    """The company that sent a file: the name of the folder it lies in."""
    return F.nullif(F.regexp_extract("file_path", r"([^/]*)/[^/]*$", 1), F.lit(""))


def file_kind() -> Column:
    """'volume' for volume workbooks, else 'price', from the file name."""
    return F.when(F.startswith(file_name(), F.lit("volumen")), "volume").otherwise("price")


def published_date() -> Column:
    """Publication date encoded in the file name."""
    return F.try_to_date(F.regexp_extract("file_path", r"(\d{4}_\d{2}_\d{2})\.xlsx$", 1), "yyyy_MM_dd")


def file_status(cells: DataFrame) -> DataFrame:
    """One row per file: kind, publication date, company, status and bad cells.

    Status is the first that applies: ``not_workbook`` (a decoded web page),
    ``missing_sheet``, ``bad_cell`` (data cells that are neither empty, 'nd'
    nor a plain number), else ``ok``.
    """
    kind = file_kind()
    expected = F.when(kind == "volume", F.lit(VOLUME_SHEET)).otherwise(F.lit(PRICE_SHEET))
    first_col = F.when(kind == "volume", F.lit(3)).otherwise(F.lit(2))
    in_sheet = F.col("sheet") == expected
    bad = (
        in_sheet & (F.col("row_idx") > HEADER_ROW) & (F.col("col_idx") >= first_col)
        & F.col("value").isNotNull() & (F.col("value") != NOT_AVAILABLE) & ~is_decimal_text("value")
    )
    agg = cells.groupBy("file_path").agg(
        F.max("company_code").alias("company_code"),
        F.count_if(F.col("sheet").isNull()).alias("_pages"),
        F.count_if(in_sheet).alias("_sheet_cells"),
        F.count_if(bad).alias("bad_cells"),
    )
    status = (
        F.when(F.col("_pages") > 0, "not_workbook")
        .when(F.col("_sheet_cells") == 0, "missing_sheet")
        .when(F.col("bad_cells") > 0, "bad_cell")
        .otherwise("ok")
    )
    return agg.select(
        "file_path", "company_code", file_kind().alias("kind"), published_date().alias("published"),
        status.alias("status"), F.col("bad_cells").cast("bigint").alias("bad_cells"),
    )


def ok_files(status: DataFrame) -> DataFrame:
    """Paths of files with status 'ok'."""
    return status.where(F.col("status") == "ok").select("file_path")


def _volume_rows(cells: DataFrame, status: DataFrame) -> DataFrame:
    """Cells of volume-sheet data rows, each carrying its row's region and label."""
    vol = cells.where((F.col("sheet") == VOLUME_SHEET) & (F.col("row_idx") > HEADER_ROW)).join(ok_files(status), "file_path", "left_semi")
    w = Window.partitionBy("file_path", "row_idx")
    return vol.select(
        "*",
        F.max(F.when(F.col("col_idx") == 1, F.trim("value"))).over(w).alias("_region"),
        F.max(F.when(F.col("col_idx") == 2, F.col("value"))).over(w).alias("_label"),
    ).where(F.col("_region").isin("1", "2"))


def _price_rows(cells: DataFrame, status: DataFrame) -> DataFrame:
    """Cells of price-sheet data rows with the row's month and a blank-cell flag."""
    pr = cells.where((F.col("sheet") == PRICE_SHEET) & (F.col("row_idx") > HEADER_ROW)).join(ok_files(status), "file_path", "left_semi")
    w = Window.partitionBy("file_path", "row_idx")
    blank = F.when((F.col("col_idx") >= 2) & F.col("value").isNull(), 1).otherwise(0)
    return pr.select(
        "*",
        F.max(F.when(F.col("col_idx") == 1, F.col("value"))).over(w).alias("_period_text"),
        F.sum(blank).over(w).alias("_blanks"),
    )


def _month(text: Column) -> Column:
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def volume_cells_long(cells: DataFrame, areas: DataFrame, status: DataFrame) -> DataFrame:
    """One row per cell of the volume sheets' area rows ('nd' dropped, blanks null).

    A cell under a header without a month keeps its volume with a null period.
    """
    labels = areas.select(F.col("volume_label").alias("_label"), "area_code", "area_name")
    rows = _volume_rows(cells, status).where(F.col("col_idx") >= 3).join(labels, "_label")
    return rows.where(~F.col("value").eqNullSafe(NOT_AVAILABLE)).select(
        "file_path", "company_code", F.col("_region").cast("int").alias("region"),
        _month(F.col("header")).alias("period"), "area_code", "area_name",
        F.trim("value").try_cast("double").alias("volume"),
    )


def price_cells_long(cells: DataFrame, areas: DataFrame, status: DataFrame) -> DataFrame:
    """One row per file, area and month of the price sheets.

    A month with any blank price cell is dropped whole before the unpivot; an
    'nd' cell drops only itself.
    """
    labels = areas.where(F.col("price_label").isNotNull()).select(F.col("price_label").alias("header"), "area_code")
    rows = _price_rows(cells, status).where((F.col("_blanks") == 0) & (F.col("col_idx") >= 2))
    rows = rows.join(labels, "header").where(F.col("value") != NOT_AVAILABLE)
    return rows.select(
        "file_path", "company_code", _month(F.col("_period_text")).alias("period"), "area_code",
        F.trim("value").try_cast("double").alias("price"),
    )


def crosswalk_rejects(cells: DataFrame, areas: DataFrame, status: DataFrame) -> DataFrame:
    """Report spellings missing from the crosswalk, with the data cells they drop."""
    vol_labels = areas.select(F.col("volume_label").alias("label")).where(F.col("label").isNotNull()).distinct()
    vol = (
        _volume_rows(cells, status).where(F.col("col_idx") >= 3)
        .select("file_path", "company_code", F.col("_label").alias("label"))
        .join(vol_labels, "label", "left_anti")
        .groupBy("file_path", "company_code", "label").agg(F.count("*").alias("cells"))
        .withColumn("kind", F.lit("volume"))
    )
    price_labels = areas.select(F.col("price_label").alias("label")).where(F.col("label").isNotNull()).distinct()
    price = (
        cells.where((F.col("sheet") == PRICE_SHEET) & (F.col("row_idx") > HEADER_ROW) & (F.col("col_idx") >= 2))
        .join(ok_files(status), "file_path", "left_semi")
        .select("file_path", "company_code", F.col("header").alias("label"))
        .join(price_labels, "label", "left_anti")
        .groupBy("file_path", "company_code", "label").agg(F.count("*").alias("cells"))
        .withColumn("kind", F.lit("price"))
    )
    return vol.unionByName(price).select("file_path", "company_code", "kind", "label", "cells")


def _marked_letters() -> tuple[str, str]:
    """Lower-case letters of one character that carry a mark, and the letters without it."""
    pairs = [(chr(c), unicodedata.normalize("NFD", chr(c))[0]) for c in range(0xC0, 0x1F00)]
    pairs = [(a, b) for a, b in pairs if a != b and a == a.lower()]
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def plain_spelling(label: Column) -> Column:
    """Lower case, without accents and other marks, single inner spaces and none outside."""
    bare = F.regexp_replace(F.translate(F.lower(label), *_marked_letters()), r"\p{M}", "")
    return F.trim(F.regexp_replace(bare, r"[\s\u00a0]+", " "))


def suggest_areas(rejects: DataFrame, areas: DataFrame) -> DataFrame:
    """The area with the nearest spelling for every rejected label, by edits of single characters.

    The crosswalk has a few dozen areas, so all their spellings travel with
    each distinct label as one array.
    """
    spellings = F.filter(F.array(*[plain_spelling(F.col(c)) for c in ("volume_label", "price_label", "area_name")]), lambda s: s.isNotNull())
    known = areas.select(F.collect_list(F.struct(spellings.alias("spellings"), "area_code", "area_name"))).scalar()
    labels = rejects.where(F.col("label").isNotNull()).groupBy("kind", "label").agg(F.count("*").alias("files"), F.sum("cells").alias("cells"))
    labels = labels.withColumns({"_plain": plain_spelling(F.col("label")), "_known": known})

    def nearest(area: Column) -> Column:
        distance = F.array_min(F.transform(area["spellings"], lambda s: F.levenshtein(s, F.col("_plain"))))
        return F.struct(distance.alias("distance"), area["area_code"].alias("area_code"), area["area_name"].alias("area_name"))

    found = labels.withColumn("_best", F.array_min(F.filter(F.transform("_known", nearest), lambda a: a["distance"].isNotNull())))
    return found.select("kind", "label", "files", "cells", "_best.area_code", "_best.area_name", "_best.distance")


def latest_editions(status: DataFrame) -> DataFrame:
    """Status rows of each company's latest ok volume file and the ok price file of the same day."""
    ok = status.where((F.col("status") == "ok") & F.col("company_code").isNotNull())
    latest = F.max(F.when(F.col("kind") == "volume", F.col("published"))).over(Window.partitionBy("company_code"))
    return ok.withColumn("_latest", latest).where(F.col("published") == F.col("_latest")).drop("_latest")


def edition_facts(cells: DataFrame, areas: DataFrame, status: DataFrame, how: str = "left") -> DataFrame:
    """Fact rows of each company's latest edition: volumes joined to same-day prices.

    ``how='left'`` keeps volumes without a price (null price); ``'inner'``
    keeps only priced volumes. Cells of other editions are left out before any
    row is rebuilt.
    """
    editions = latest_editions(status)
    vol = volume_cells_long(cells, areas, editions.where(F.col("kind") == "volume"))
    price = price_cells_long(cells, areas, editions.where(F.col("kind") == "price"))
    price = price.select("company_code", "period", "area_code", "price")
    return vol.join(price, ["company_code", "period", "area_code"], how).select(*FACT_ORDER)


def newer_than_mark(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows strictly after the fact table's latest period (all rows if it is empty).

    The mark is a scalar subquery, planned together with the rows.
    """
    mark = facts.select(F.max("period")).scalar()
    return rows.where(mark.isNull() | (F.col("period") > mark))


def control_totals(rows: DataFrame) -> DataFrame:
    """Rows, plain volume sum and plain price sum per month of a load."""
    return rows.groupBy("period").agg(
        F.count("*").alias("rows"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("price"),
    )


def revisions(volume_long: DataFrame, status: DataFrame) -> DataFrame:
    """How later editions revise each area-month volume already published.

    An edition is one file; should a file repeat an area-month, the sum of its
    volumes stands for it (null if one of them is). Cells without a month are
    left out.
    """
    key = ["company_code", "area_code", "period"]
    whole_sum = F.when(F.count("volume") == F.count("*"), F.sum("volume"))
    per_file = volume_long.where(F.col("period").isNotNull()).groupBy(*key, "file_path").agg(whole_sum.alias("volume"))
    dated = per_file.join(status.select("file_path", "published"), "file_path")
    w = Window.partitionBy(*key).orderBy("published", "file_path")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = F.lag("volume").over(w)
    changed = F.when(F.row_number().over(w) > 1, ~F.col("volume").eqNullSafe(prev))
    rows = dated.select(
        *key,
        F.count("*").over(Window.partitionBy(*key)).alias("editions"),
        F.first("volume").over(whole).alias("first_volume"),
        F.last("volume").over(whole).alias("last_volume"),
        changed.alias("_changed"),
    )
    return rows.where(F.col("editions") >= 2).groupBy(*key).agg(
        F.first("editions").alias("editions"),
        F.first("first_volume").alias("first_volume"),
        F.first("last_volume").alias("last_volume"),
        F.count_if(F.col("_changed")).cast("bigint").alias("changed_editions"),
    ).select(*key, "editions", "first_volume", "last_volume", (F.col("last_volume") - F.col("first_volume")).alias("change"), "changed_editions")


def merge_facts(facts: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored facts with every ``(company, area, period)`` present in ``new_rows`` replaced."""
    key = ["company_code", "area_code", "period"]
    new = new_rows.select(*[F.col(k).alias(f"_{k}") for k in key]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]  # a row without a month is replaced too, so a rerun changes nothing
    kept = facts.join(new, same, "left_anti")
    return kept.select(*FACT_ORDER).unionByName(new_rows.select(*FACT_ORDER))

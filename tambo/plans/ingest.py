"""Jobs that validate, reshape and load the monthly report workbooks.

The load appends to a fact table: given only the read-only input folder, the
jobs load into a job-owned copy of the fact table under the shared checkpoint
folder; pass ``facts_path`` to load into a real table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.operators import reports as R
from tambo.session import new_work_dir
from tambo.sources import store
from tambo.sources.tables import MONTHLY_FACTS, REPORT_CELLS, read_table
from tambo.sources.workbooks import decode_files


def cells(spark: SparkSession, base: str) -> DataFrame:
    """The decoded report cells."""
    return read_table(spark, base, "report_cells")


def areas(spark: SparkSession, base: str) -> DataFrame:
    """The area crosswalk."""
    return read_table(spark, base, "area_codes")


def facts(spark: SparkSession, base: str) -> DataFrame:
    """The stored monthly fact table."""
    return read_table(spark, base, "monthly_facts")


def status(spark: SparkSession, base: str) -> DataFrame:
    """Validation status of every report file."""
    return R.file_status(cells(spark, base))


def report_file_check(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Status of every report file; files that are not ok are written to quarantine."""
    out_dir = out_dir or new_work_dir(spark, "report_file_check")
    store.write_table(status(spark, base), f"{out_dir}/file_status")
    checked = spark.read.parquet(f"{out_dir}/file_status")
    store.write_table(checked.where("status <> 'ok'"), f"{out_dir}/quarantine")
    return checked


def volume_cells_long(spark: SparkSession, base: str) -> DataFrame:
    """Volume sheets of valid files as one row per area and month."""
    return R.volume_cells_long(cells(spark, base), areas(spark, base), status(spark, base))


def price_cells_long(spark: SparkSession, base: str) -> DataFrame:
    """Price sheets of valid files as one row per area and month."""
    return R.price_cells_long(cells(spark, base), areas(spark, base), status(spark, base))


def crosswalk_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Report spellings missing from the crosswalk, with the cells they drop."""
    return R.crosswalk_rejects(cells(spark, base), areas(spark, base), status(spark, base))


def crosswalk_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """The likely area of every report spelling that the crosswalk lacks."""
    return R.suggest_areas(crosswalk_rejects(spark, base), areas(spark, base))


def new_fact_rows(spark: SparkSession, base: str, how: str = "left", stored: DataFrame | None = None) -> DataFrame:
    """Latest-edition fact rows newer than the stored fact table's mark."""
    c, a = cells(spark, base), areas(spark, base)
    rows = R.edition_facts(c, a, R.file_status(c), how)
    return R.newer_than_mark(rows, stored if stored is not None else facts(spark, base))


def prepare_load(spark: SparkSession, base: str, facts_path: str, out_dir: str, how: str = "left") -> DataFrame:
    """What the next report load will append to the fact table at ``facts_path``.

    Writes the file status, the quarantine of bad files, the unmatched area
    spellings, the latest editions' rows and, last, the rows to append.
    """
    c, a = cells(spark, base), areas(spark, base)
    store.write_table(R.file_status(c), f"{out_dir}/file_status")
    checked = spark.read.parquet(f"{out_dir}/file_status")
    store.write_table(checked.where("status <> 'ok'"), f"{out_dir}/quarantine")
    store.write_table(R.crosswalk_rejects(c, a, checked), f"{out_dir}/crosswalk_rejects")
    store.write_table(R.edition_facts(c, a, checked, how), f"{out_dir}/edition_rows")
    edition_rows = spark.read.schema(MONTHLY_FACTS).parquet(f"{out_dir}/edition_rows").select(*R.FACT_ORDER)
    stored = store.read_stored(spark, facts_path, MONTHLY_FACTS)
    store.write_table(R.newer_than_mark(edition_rows, stored), f"{out_dir}/appended")
    return spark.read.schema(MONTHLY_FACTS).parquet(f"{out_dir}/appended").select(*R.FACT_ORDER)


def load_reports(spark: SparkSession, base: str, facts_path: str, out_dir: str, how: str = "left") -> DataFrame:
    """The full report load into the fact table at ``facts_path``.

    Prepares the load, prints its control totals, appends, then checks that a
    second run would append nothing. Returns the appended rows.
    """
    appended = prepare_load(spark, base, facts_path, out_dir, how)
    edition_rows = spark.read.schema(MONTHLY_FACTS).parquet(f"{out_dir}/edition_rows")
    for r in R.control_totals(appended).orderBy("period").collect():
        print(f"load {r['period']}: rows={r['rows']} volume={r['volume']} price={r['price']}")
    store.append_rows(appended.select(*[f.name for f in MONTHLY_FACTS.fields]), facts_path)
    again = R.newer_than_mark(edition_rows, store.read_stored(spark, facts_path, MONTHLY_FACTS)).count()
    print(f"load_reports: {appended.count()} rows appended; a rerun would append {again}")
    return appended


def _facts_copy(spark: SparkSession, base: str, name: str) -> tuple[str, str]:
    out_dir = new_work_dir(spark, name)
    path = f"{out_dir}/monthly_facts"
    store.write_table(facts(spark, base), path)
    return out_dir, path


def ingest_reports(spark: SparkSession, base: str, facts_path: str | None = None) -> DataFrame:
    """Append each company's latest edition (left join to prices) beyond the mark."""
    if facts_path:
        return load_reports(spark, base, facts_path, new_work_dir(spark, "ingest_reports"), "left")
    out_dir, path = _facts_copy(spark, base, "ingest_reports")
    return load_reports(spark, base, path, out_dir, "left")


def ingest_reports_inner(spark: SparkSession, base: str, facts_path: str | None = None) -> DataFrame:
    """The same load keeping only volumes that have a price."""
    if facts_path:
        return load_reports(spark, base, facts_path, new_work_dir(spark, "ingest_reports_inner"), "inner")
    out_dir, path = _facts_copy(spark, base, "ingest_reports_inner")
    return load_reports(spark, base, path, out_dir, "inner")


def company_onboarding(spark: SparkSession, base: str, facts_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Load the whole history of companies that have sent workbooks but have no stored facts yet.

    The monthly load only takes months after the newest stored one, so it would
    drop a new company's past. Here each new company's latest valid edition is
    loaded whole. All its rows appear in the fact table at once, and from then
    on the company counts as known, so a second run returns and stores nothing.
    Companies without a valid volume workbook stay new.

    Writes to ``out_dir``: the new companies, their decoded cells, the status of
    their files, the quarantine of bad ones and the unmatched area spellings.
    """
    out_dir = out_dir or new_work_dir(spark, "company_onboarding")
    if not facts_path:
        facts_path = f"{out_dir}/monthly_facts"
        store.write_table(facts(spark, base), facts_path)
    books = read_table(spark, base, "report_workbooks").withColumn("company_code", R.file_company())
    known = store.read_stored(spark, facts_path, MONTHLY_FACTS).select("company_code").distinct()
    # Only paths are read here. The stored list has a known size, so Spark need not shuffle the files themselves.
    store.write_table(books.select("company_code").distinct().join(known, "company_code", "left_anti"), f"{out_dir}/new_companies")
    new = spark.read.schema("company_code string").parquet(f"{out_dir}/new_companies")
    store.write_table(decode_files(books.join(new, "company_code", "left_semi")), f"{out_dir}/cells")
    c, a = spark.read.schema(REPORT_CELLS).parquet(f"{out_dir}/cells"), areas(spark, base)
    store.write_table(R.file_status(c), f"{out_dir}/file_status")
    checked = spark.read.parquet(f"{out_dir}/file_status")
    store.write_table(checked.where("status <> 'ok'"), f"{out_dir}/quarantine")
    store.write_table(R.crosswalk_rejects(c, a, checked), f"{out_dir}/crosswalk_rejects")
    store.write_table(R.edition_facts(c, a, checked).where(F.col("period").isNotNull()), f"{out_dir}/appended")
    rows = spark.read.schema(MONTHLY_FACTS).parquet(f"{out_dir}/appended")
    if not rows.isEmpty():
        store.append_rows(rows, facts_path, run=f"company-onboarding-{uuid.uuid4().hex}")
    return rows.select(*R.FACT_ORDER)


def compact_facts(spark: SparkSession, facts_path: str) -> DataFrame:
    """Fold the small pieces that loads and streams have appended to the fact table into one rewrite of it.

    Readers and a running report stream go on meanwhile. Returns the table.
    """
    store.compact_table(spark, facts_path, MONTHLY_FACTS)
    return store.read_stored(spark, facts_path, MONTHLY_FACTS).select(*R.FACT_ORDER)


def load_control_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-month rows and plain sums of what the next load would append."""
    return R.control_totals(new_fact_rows(spark, base, "left"))


def report_revisions(spark: SparkSession, base: str) -> DataFrame:
    """How later editions revise published area-month volumes."""
    st = status(spark, base)
    return R.revisions(R.volume_cells_long(cells(spark, base), areas(spark, base), st), st)


def merge_report_revisions(spark: SparkSession, base: str, facts_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Upsert the latest editions of valid files into the fact table at ``facts_path``, which is replaced.

    The file status and the quarantine of bad files go to ``out_dir``. Without
    ``facts_path`` the merged table is written there too.
    """
    out_dir = out_dir or new_work_dir(spark, "merge_report_revisions")
    checked = report_file_check(spark, base, out_dir)
    editions = R.edition_facts(cells(spark, base), areas(spark, base), checked, "left")
    path = facts_path or f"{out_dir}/monthly_facts"
    if facts_path:
        store.rewrite_table(spark, path, MONTHLY_FACTS, lambda rows: R.merge_facts(rows, editions))
    else:
        store.write_table(R.merge_facts(facts(spark, base), editions), path)
    return store.read_stored(spark, path, MONTHLY_FACTS).select(*R.FACT_ORDER)


REPORT_FILE_CHECK_SQL = r"""
WITH k AS (SELECT *, CASE WHEN starts_with(regexp_extract(file_path, '([^/]*)$', 1), 'volumen') THEN 'volume' ELSE 'price' END AS kind
           FROM report_cells),
e AS (SELECT *, CASE WHEN kind = 'volume' THEN 'VOLUMEN REGIONAL Y DEPTAL ' ELSE 'PRECIO ($) TOTAL DEP' END AS expected,
             CASE WHEN kind = 'volume' THEN 3 ELSE 2 END AS first_col FROM k),
b AS (SELECT *, (sheet = expected AND row_idx > 3 AND col_idx >= first_col AND value IS NOT NULL AND value <> 'nd'
                 AND NOT regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')) AS bad FROM e)
SELECT file_path, max(company_code) AS company_code, any_value(kind) AS kind,
       CAST(strptime(regexp_extract(file_path, '(\d{4}_\d{2}_\d{2})\.xlsx$', 1), '%Y_%m_%d') AS DATE) AS published,
       CASE WHEN count(*) FILTER (WHERE sheet IS NULL) > 0 THEN 'not_workbook'
            WHEN count(*) FILTER (WHERE sheet = expected) = 0 THEN 'missing_sheet'
            WHEN count(*) FILTER (WHERE bad) > 0 THEN 'bad_cell' ELSE 'ok' END AS status,
       count(*) FILTER (WHERE bad) AS bad_cells
FROM b GROUP BY file_path
"""

_OK_CELLS = f"""
SELECT c.* FROM report_cells c WHERE c.file_path IN (SELECT file_path FROM ({REPORT_FILE_CHECK_SQL}) WHERE status = 'ok')
"""

_VOLUME_ROWS = f"""
WITH v AS (SELECT * FROM ({_OK_CELLS}) WHERE sheet = 'VOLUMEN REGIONAL Y DEPTAL ' AND row_idx > 3),
r AS (SELECT file_path, row_idx, max(CASE WHEN col_idx = 1 THEN trim(value) END) AS region_txt,
             max(CASE WHEN col_idx = 2 THEN value END) AS label FROM v GROUP BY 1, 2)
SELECT v.*, r.region_txt, r.label FROM v JOIN r USING (file_path, row_idx) WHERE r.region_txt IN ('1', '2')
"""

VOLUME_CELLS_LONG_SQL = f"""
SELECT v.file_path, v.company_code, CAST(v.region_txt AS INTEGER) AS region,
       CAST(try_strptime(substr(v.header, 1, 10), '%Y-%m-%d') AS DATE) AS period, a.area_code, a.area_name,
       TRY_CAST(trim(v.value) AS DOUBLE) AS volume
FROM ({_VOLUME_ROWS}) v JOIN area_codes a ON a.volume_label = v.label
WHERE v.col_idx >= 3 AND (v.value IS NULL OR v.value <> 'nd')
"""

PRICE_CELLS_LONG_SQL = f"""
WITH p AS (SELECT * FROM ({_OK_CELLS}) WHERE sheet = 'PRECIO ($) TOTAL DEP' AND row_idx > 3),
r AS (SELECT file_path, row_idx, max(CASE WHEN col_idx = 1 THEN value END) AS period_txt,
             count(*) FILTER (WHERE col_idx >= 2 AND value IS NULL) AS blanks FROM p GROUP BY 1, 2)
SELECT p.file_path, p.company_code, CAST(try_strptime(substr(r.period_txt, 1, 10), '%Y-%m-%d') AS DATE) AS period,
       a.area_code, TRY_CAST(trim(p.value) AS DOUBLE) AS price
FROM p JOIN r USING (file_path, row_idx) JOIN area_codes a ON a.price_label = p.header
WHERE r.blanks = 0 AND p.col_idx >= 2 AND p.value <> 'nd'
"""

CROSSWALK_REJECTS_SQL = f"""
SELECT file_path, company_code, 'volume' AS kind, label, count(*) AS cells
FROM ({_VOLUME_ROWS}) v
WHERE col_idx >= 3 AND (label IS NULL OR label NOT IN (SELECT volume_label FROM area_codes WHERE volume_label IS NOT NULL))
GROUP BY file_path, company_code, label
UNION ALL
SELECT file_path, company_code, 'price', header, count(*)
FROM ({_OK_CELLS}) p
WHERE sheet = 'PRECIO ($) TOTAL DEP' AND row_idx > 3 AND col_idx >= 2
  AND (header IS NULL OR header NOT IN (SELECT price_label FROM area_codes WHERE price_label IS NOT NULL))
GROUP BY file_path, company_code, header
"""


def _plain(c: str) -> str:
    return f"trim(regexp_replace(strip_accents(lower({c})), '\\s+', ' ', 'g'))"


CROSSWALK_SUGGESTIONS_SQL = f"""
WITH r AS (SELECT kind, label, count(*) AS files, CAST(sum(cells) AS BIGINT) AS cells FROM ({CROSSWALK_REJECTS_SQL})
           WHERE label IS NOT NULL GROUP BY kind, label),
s AS (SELECT area_code, area_name, unnest([volume_label, price_label, area_name]) AS spelling FROM area_codes),
d AS (SELECT r.*, area_code, area_name, levenshtein({_plain('spelling')}, {_plain('label')}) AS distance FROM r, s WHERE spelling IS NOT NULL)
SELECT kind, label, files, cells, area_code, area_name, CAST(distance AS INTEGER) AS distance FROM d
QUALIFY row_number() OVER (PARTITION BY kind, label ORDER BY distance, area_code) = 1
"""


def _edition_sql(how: str) -> str:
    return f"""
WITH st AS ({REPORT_FILE_CHECK_SQL}),
lv AS (SELECT company_code, max(published) AS published FROM st WHERE status = 'ok' AND kind = 'volume' GROUP BY 1),
vf AS (SELECT st.file_path, st.company_code, st.published FROM st JOIN lv USING (company_code, published)
       WHERE st.status = 'ok' AND st.kind = 'volume'),
pf AS (SELECT st.file_path, st.company_code, st.published FROM st JOIN lv USING (company_code, published)
       WHERE st.status = 'ok' AND st.kind = 'price'),
v AS (SELECT * FROM ({VOLUME_CELLS_LONG_SQL}) WHERE file_path IN (SELECT file_path FROM vf)),
p AS (SELECT * FROM ({PRICE_CELLS_LONG_SQL}) WHERE file_path IN (SELECT file_path FROM pf))
SELECT v.company_code, v.region, v.period, v.volume, v.area_name, v.area_code, p.price
FROM v {how} JOIN p ON p.company_code = v.company_code AND p.period = v.period AND p.area_code = v.area_code
"""


_MARK = "(SELECT max(period) FROM monthly_facts)"

INGEST_REPORTS_SQL = f"""
SELECT * FROM ({_edition_sql('LEFT')}) WHERE {_MARK} IS NULL OR period > {_MARK}
"""

INGEST_REPORTS_INNER_SQL = f"""
SELECT * FROM ({_edition_sql('INNER')}) WHERE {_MARK} IS NULL OR period > {_MARK}
"""

# Here report_cells stands for the decoded cells of report_workbooks.
COMPANY_ONBOARDING_SQL = f"""
SELECT * FROM ({_edition_sql('LEFT')}) WHERE period IS NOT NULL AND company_code NOT IN (SELECT company_code FROM monthly_facts)
"""

LOAD_CONTROL_TOTALS_SQL = f"""
SELECT period, count(*) AS rows, coalesce(sum(volume), 0) AS volume, coalesce(sum(price), 0) AS price
FROM ({INGEST_REPORTS_SQL}) GROUP BY period
"""

REPORT_REVISIONS_SQL = f"""
WITH f AS (SELECT company_code, area_code, period, file_path, CASE WHEN count(volume) = count(*) THEN sum(volume) END AS volume
           FROM ({VOLUME_CELLS_LONG_SQL}) WHERE period IS NOT NULL GROUP BY company_code, area_code, period, file_path),
v AS (SELECT f.*, st.published FROM f JOIN ({REPORT_FILE_CHECK_SQL}) st USING (file_path)),
o AS (SELECT *, row_number() OVER w AS rn, lag(volume) OVER w AS prev,
             count(*) OVER (PARTITION BY company_code, area_code, period) AS editions,
             first_value(volume) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_volume,
             last_value(volume) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_volume
      FROM v WINDOW w AS (PARTITION BY company_code, area_code, period ORDER BY published, file_path))
SELECT company_code, area_code, period, any_value(editions) AS editions, any_value(first_volume) AS first_volume,
       any_value(last_volume) AS last_volume, any_value(last_volume) - any_value(first_volume) AS change,
       count(*) FILTER (WHERE rn > 1 AND volume IS DISTINCT FROM prev) AS changed_editions
FROM o WHERE editions >= 2 GROUP BY company_code, area_code, period
"""

MERGE_REPORT_REVISIONS_SQL = f"""
WITH n AS ({_edition_sql('LEFT')})
SELECT company_code, region, period, volume, area_name, area_code, price FROM monthly_facts f
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.company_code = f.company_code AND n.area_code = f.area_code AND n.period IS NOT DISTINCT FROM f.period)
UNION ALL
SELECT * FROM n
"""

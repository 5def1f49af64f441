"""Report validation, unpivot and load jobs against SQL and the load rules."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import duckdb
import pytest

from tambo.operators import reports as R
from tambo.plans import ingest as P
from tambo.session import new_work_dir
from tambo.sources import store
from tambo.sources.tables import AREA_CODES, MONTHLY_FACTS, REPORT_WORKBOOKS

from .conftest import assert_same, data, duck

CASES = [
    (P.report_file_check, P.REPORT_FILE_CHECK_SQL),
    (P.volume_cells_long, P.VOLUME_CELLS_LONG_SQL),
    (P.price_cells_long, P.PRICE_CELLS_LONG_SQL),
    (P.crosswalk_rejects, P.CROSSWALK_REJECTS_SQL),
    (P.ingest_reports, P.INGEST_REPORTS_SQL),
    (P.ingest_reports_inner, P.INGEST_REPORTS_INNER_SQL),
    (P.load_control_totals, P.LOAD_CONTROL_TOTALS_SQL),
    (P.report_revisions, P.REPORT_REVISIONS_SQL),
    (P.merge_report_revisions, P.MERGE_REPORT_REVISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, sf):
    base = data(sf)
    assert_same(job(spark, base), duck(base, sql))


def _cells(spark):
    """A made-up pair of workbooks in the report layout, decoded to cells."""
    vol = "reports/C1/volumen_mensual_2023_06_15.xlsx"
    pri = "reports/C1/precio_mensual_2023_06_15.xlsx"
    rows = []
    months = ["2023-01-01", "2023-02-01", "2023-03-01", "2023-04-01"]
    head = ["Región", "Departamento"] + months
    for j, h in enumerate(head):
        rows.append((vol, "C1", R.VOLUME_SHEET, 3, j + 1, None, h))
    body = [["1", "ALFA", "3100", "2800", "3100", "3000"], ["2", "BETA", "6200", "nd", "9300", "6000"],
            ["2", "GAMMA", "500", "500", "500", "500"], [None, "TOTAL", "9800", "3300", "12900", "9500"]]
    for i, line in enumerate(body):
        for j, v in enumerate(line):
            rows.append((vol, "C1", R.VOLUME_SHEET, 4 + i, j + 1, head[j], v))
    phead = ["PERIODO", "Alfa", "Beta"]
    for j, h in enumerate(phead):
        rows.append((pri, "C1", R.PRICE_SHEET, 3, j + 1, None, h))
    pbody = [["2023-01-01", "2000", "2300"], ["2023-02-01", "2100", "nd"], ["2023-03-01", "2200", None], ["2023-04-01", "2400", "nd"]]
    for i, line in enumerate(pbody):
        for j, v in enumerate(line):
            rows.append((pri, "C1", R.PRICE_SHEET, 4 + i, j + 1, phead[j], v))
    cells = spark.createDataFrame(rows, "file_path string, company_code string, sheet string, row_idx int, col_idx int, header string, value string")
    areas = spark.createDataFrame([(5, "ALFA", "Alfa", "Alfa"), (15, "BETA", "Beta", "Beta")],
                                  "area_code int, volume_label string, price_label string, area_name string")
    return cells, areas


def test_left_and_inner_join_counts(spark):
    cells, areas = _cells(spark)
    st = R.file_status(cells)
    assert {r["status"] for r in st.collect()} == {"ok"}
    left = R.edition_facts(cells, areas, st, "left")
    inner = R.edition_facts(cells, areas, st, "inner")
    assert left.count() == 7 and inner.count() == 4
    rej = {(r["kind"], r["label"]): r["cells"] for r in R.crosswalk_rejects(cells, areas, st).collect()}
    assert rej == {("volume", "GAMMA"): 4}


def test_mark_and_rerun(spark):
    cells, areas = _cells(spark)
    st = R.file_status(cells)
    rows = R.edition_facts(cells, areas, st, "left")
    stored = spark.createDataFrame([("C1", 1, dt.date(2023, 2, 1), 1.0, "Alfa", 5, 1.0)], MONTHLY_FACTS)
    new = R.newer_than_mark(rows, stored)
    assert new.count() == 4
    assert R.newer_than_mark(rows, stored.unionByName(new.select(*stored.columns))).count() == 0
    assert R.newer_than_mark(rows, stored.limit(0)).count() == 7


def test_load_appends_once(spark, sf01):
    out = new_work_dir(spark, "load-test")
    path = f"{out}/facts"
    store.write_table(P.facts(spark, sf01), path)
    before = spark.read.parquet(path).count()
    appended = P.load_reports(spark, sf01, path, out).count()
    assert spark.read.parquet(path).count() == before + appended
    second = P.load_reports(spark, sf01, path, new_work_dir(spark, "load-test2")).count()
    assert second == 0


def test_merge_replaces_the_stored_table_once(spark, sf01):
    out = new_work_dir(spark, "merge-test")
    path = f"{out}/facts"
    store.write_table(P.facts(spark, sf01), path)
    rows = lambda: sorted(map(tuple, store.read_stored(spark, path, MONTHLY_FACTS).collect()), key=str)
    before = rows()
    P.merge_report_revisions(spark, sf01, path, out)
    once = rows()
    P.merge_report_revisions(spark, sf01, path, out)
    assert before != once == rows()
    assert_same(P.merge_report_revisions(spark, sf01), duck(sf01, P.MERGE_REPORT_REVISIONS_SQL))
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.count() == P.status(spark, sf01).where("status <> 'ok'").count() > 0


def test_onboarding_loads_whole_histories_once(spark, tmp_path):
    for sf in ("sf0.01", "odd"):
        out, path = str(tmp_path / sf), str(tmp_path / sf / "monthly_facts")
        store.write_table(P.facts(spark, data(sf)), path)
        before = P.facts(spark, data(sf)).count()
        rows = P.company_onboarding(spark, data(sf), path, out)
        con = duckdb.connect()
        for name, place in [("report_cells", f"{out}/cells/*.parquet"), ("area_codes", data(sf) + "/area_codes.parquet"),
                            ("monthly_facts", data(sf) + "/monthly_facts.parquet")]:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{place}')")
        assert_same(rows, con.execute(P.COMPANY_ONBOARDING_SQL).df())
        added = rows.count()
        assert added > 500 and rows.agg({"period": "min"}).first()[0] < dt.date(2021, 1, 1)
        assert store.read_stored(spark, path, MONTHLY_FACTS).count() == before + added
        reasons = {r.status for r in spark.read.parquet(f"{out}/quarantine").collect()}
        assert "not_workbook" in reasons and "ok" not in reasons
        again = P.company_onboarding(spark, data(sf), path, str(tmp_path / sf / "again"))
        assert again.isEmpty() and store.read_stored(spark, path, MONTHLY_FACTS).count() == before + added


def _book(sheet, rows):
    """A made-up workbook file; cells that are None are left out of it."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    lines = "".join(f'<row r="{r + 1}">' + "".join(f'<c r="{"ABCDEFG"[c]}{r + 1}" t="str"><v>{v}</v></c>' for c, v in enumerate(line) if v is not None)
                    + "</row>" for r, line in rows.items())
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="{sheet}" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{lines}</sheetData></worksheet>')
    return data.getvalue()


def test_cells_left_out_of_a_workbook_are_blank(spark, tmp_path):
    volumes = _book(R.VOLUME_SHEET, {3: [None, "Región", "Departamento", "2020-01-01", "2020-02-01", "Nota"],
                                     4: [None, "1", "ALFA", None, "28", "5"], 5: [None, "2", "BETA", "7", "8"], 7: [None, "made-up footnote"]})
    prices = _book(R.PRICE_SHEET, {3: [None, "PERIODO", "Alfa", "Beta"], 4: [None, "2020-01-01", "900"], 5: [None, "2020-02-01", "910", "920"]})
    files = [("in/C1/volumen_mensual_2020_03_05.xlsx", volumes), ("in/C1/precio_mensual_2020_03_05.xlsx", prices),
             ("in/C2/volumen_mensual_2020_03_05.xlsx", volumes), ("in/C2/precio_mensual_2020_03_05.xlsx", prices[:-30]),
             ("in/C3/volumen_mensual_2020_03_05.xlsx", b""), ("in/C3/precio_mensual_2020_03_05.xlsx", prices),
             ("in/C4/volumen_mensual_2020_03_05.xlsx", volumes)]
    base = str(tmp_path)
    sent = spark.createDataFrame([(p, None, c) for p, c in files], REPORT_WORKBOOKS)
    store.write_table(sent, f"{base}/report_workbooks.parquet")
    areas = [(5, "ALFA", "Alfa", "Alfa"), (15, "BETA", "Beta", "Beta")]
    store.write_table(spark.createDataFrame(areas, AREA_CODES), f"{base}/area_codes.parquet")
    known = [("C4", 1, dt.date(2023, 1, 1), 1.0, "Alfa", 5, 1.0)]
    store.write_table(spark.createDataFrame(known, MONTHLY_FACTS), f"{base}/monthly_facts.parquet")
    rows = {(r.company_code, r.area_code, r.period.month): (r.volume, r.price) for r in P.company_onboarding(spark, base).collect()}
    expected = {(5, 1): (None, None), (5, 2): (28.0, 910.0), (15, 1): (7.0, None), (15, 2): (8.0, 920.0)}
    assert rows == {("C1", *k): v for k, v in expected.items()} | {("C2", *k): (v, None) for k, (v, _) in expected.items()}

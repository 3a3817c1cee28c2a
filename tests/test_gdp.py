"""GDP jobs: hand-built pages with known answers, and a plain-Python restatement at scale."""

from __future__ import annotations

import math
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.plans import gdp
from quarry.sources.html import parse_tables

# Made-up pages for the test: a decoy table, footnotes, entities, short and long rows.
PAGE_OK = """<html><body>
<table><caption>GDP forecast by region</caption><tr><th>Region</th><th>x</th></tr>
<tr><td>Asia</td><td>1</td></tr></table>
<table class="wikitable"><caption>Nominal GDP forecast BY COUNTRY<sup>[4]</sup></caption>
<tr><th>Country/Territory</th><th>imf<sup>[1]</sup> (2025)</th><th>World Bank</th><th>World Bank</th></tr>
<tr><td><b>World</b></td><td>101,171,248</td><td>1</td><td>2</td></tr>
<tr><td>
  Atlantis<sup>[n 1]</sup> </td><td>1,015</td><td>3</td><td>4</td></tr>
<tr><td>Erland</td><td>99,996(2024)</td></tr>
<tr></tr>
<tr><td>Caf&eacute; Land</td><td>—N/a</td><td>5</td><td>6</td><td>7</td></tr>
<tr><td>Umdoene</td><td>125</td><td>1</td><td>2</td></tr>
<tr><td>Rinuth</td></tr>
<tr><td>Norrin</td><td>abc</td></tr>
</table>
<table><caption>GDP forecast by country (later copy)</caption><tr><th>Country/Territory</th></tr></table>
</body></html>"""

PAGE_NO_TABLE = "<html><body><table><caption>Gdp forecast by country (archived)</caption></table></body></html>"
PAGE_NO_IMF = """<table><caption>GDP forecast by country</caption>
<tr><th>Country/Territory</th><th>UN</th></tr><tr><td>Erland</td><td>5</td></tr></table>"""


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("gdp_pages"))
    pages = spark.createDataFrame(
        [(1, "u1", PAGE_OK), (2, "u2", PAGE_NO_TABLE), (3, "u3", PAGE_NO_IMF)],
        "page_id long, url string, html string").withColumn("fetched_at", F.current_timestamp())
    pages.write.parquet(f"{d}/gdp_pages.parquet")
    spark.createDataFrame([("erland", "Europe"), ("  Umdoene ", "Africa")],
                          "alias string, region string").write.parquet(f"{d}/country_regions.parquet")
    return d


def test_parse_tables_text_rules():
    tables = parse_tables(PAGE_OK)
    assert [t[1] for t in tables] == ["GDP forecast by region", "Nominal GDP forecast BY COUNTRY[4]",
                                      "GDP forecast by country (later copy)"]
    rows = tables[1][2]
    assert rows[0] == ["Country/Territory", "imf(2025)", "World Bank", "World Bank"]
    assert rows[2] == ["Atlantis", "1,015", "3", "4"]
    assert rows[4][0] == "Café Land"
    assert len(rows) == 8


def test_locate(spark, small_dir):
    got = {r["page_id"]: (r["table_index"], r["caption"], r["found"])
           for r in gdp.gdp_table_locate(spark, small_dir).collect()}
    assert got == {1: (1, "Nominal GDP forecast BY COUNTRY[4]", True), 2: (None, None, False),
                   3: (0, "GDP forecast by country", True)}


def test_records(spark, small_dir):
    recs = {(r["page_id"], r["row_pos"]): r["record"] for r in gdp.gdp_table_records(spark, small_dir).collect()}
    assert recs[(1, 2)] == {"Country/Territory": "Atlantis", "imf(2025)": "1,015", "World Bank": "4"}
    assert recs[(1, 3)] == {"Country/Territory": "Erland", "imf(2025)": "99,996(2024)"}
    assert recs[(1, 6)] == {"Country/Territory": "Rinuth"}
    assert (1, 8) not in recs and len([k for k in recs if k[0] == 1]) == 7
    assert recs[(3, 1)] == {"Country/Territory": "Erland", "UN": "5"}


def test_transform_and_validation(spark, small_dir):
    rows = {(r["page_id"], r["row_pos"]): (r["Country"], r["Region"], r["GDP_USD_billion"])
            for r in gdp.gdp_transform(spark, small_dir).collect()}
    assert rows == {(1, 2): ("Atlantis", "Atlantis", 1.01), (1, 3): ("Erland", "Europe", 100.0),
                    (1, 5): ("Umdoene", "Africa", 0.12)}
    val = {r["page_id"]: (r["status"], r["n_records"], r["n_rows"])
           for r in gdp.gdp_page_validation(spark, small_dir).collect()}
    assert val == {1: ("ok", 7, 3), 2: ("no_main_table", 0, 0), 3: ("no_imf_column", 1, 0)}
    with pytest.raises(gdp.PageValidationError):
        gdp.gdp_page_validation(spark, small_dir, strict=True)
    high = [(r["rank"], r["Country"]) for r in gdp.gdp_high_gdp_report(spark, small_dir).collect()]
    assert high == [(1, "Erland")]


def test_cell_values(spark):
    from quarry.functions.numbers import clean_numeric
    cells = {"1,234,567": 1234567.0, "1,234,567(2025)": 1234567.0, " 12.5 ": 12.5, "-3": -3.0, "\u2014N/a": None,
             "N/a": None, "n/a": None, "\u2014": None, "": None, "1 2": None}
    df = spark.createDataFrame([(c,) for c in [*cells, None]], "cell string")
    got = {r[0]: r[1] for r in df.select("cell", clean_numeric(F.col("cell"))).collect()}
    assert got == {**cells, None: None}


def test_tables_with_elements_left_open():
    from quarry.sources.html import parse_tables
    page = ("<table><caption>GDP forecast <tr><th>A < B<th>C<sup>1<tr><td>x<sup>2<td>y &amp; z</td></table>"
            "<table><tr><td>next</table>")
    assert parse_tables(page) == [(0, "GDP forecast", [["A < B", "C"], ["x", "y & z"]]), (1, None, [["next"]])]


def test_empty_main_table_is_reported(spark):
    page = "<table><caption>GDP forecast by country</caption></table>"
    main = gdp.locate_main_tables(spark.createDataFrame([(1, page)], "page_id bigint, html string"))
    records = gdp.table_records(main)
    rows = gdp.transform_records(records, spark.createDataFrame([("a", "Asia")], "alias string, region string"))
    assert [tuple(r) for r in gdp.validate_pages(main, records, rows).collect()] == [(1, "no_imf_column", 0, 0)]


def test_reports_match_duckdb(spark, sf001):
    rows = gdp.gdp_transform(spark, sf001).toPandas()
    con = duckdb.connect()
    con.register("t", rows)
    stored = {(r[0], r[1]): r[2] for r in con.execute(gdp.REGION_TOP_MEAN_SQL.format(table="t")).fetchall()}
    high = sorted(con.execute(gdp.HIGH_GDP_SQL.format(table="t")).fetchall())
    got_high = sorted(tuple(r) for r in gdp.gdp_high_gdp_report(spark, sf001).collect())
    assert got_high == high
    got_stored = {(r[0], r[1]): r[2] for r in gdp.gdp_etl_stored(spark, sf001).collect()}
    assert got_stored.keys() == stored.keys()
    for k, v in stored.items():
        assert got_stored[k] == pytest.approx(v, abs=1e-9)
    got_json = {(r[0], r[1]): r[2] for r in gdp.gdp_etl_json(spark, sf001).collect()}
    assert got_json.keys() == stored.keys()
    for k, v in got_json.items():
        assert abs(v - got_stored[k]) <= 0.01 + 1e-9
        means = con.execute(
            "SELECT avg(GDP_USD_billion) FROM (SELECT GDP_USD_billion, row_number() OVER "
            "(ORDER BY GDP_USD_billion DESC, Country, row_pos) rn FROM t WHERE page_id = ? "
            "AND Region = ?) WHERE rn <= 5", [k[0], k[1]]).fetchall()[0][0]
        assert v == float(round(means * 100)) / 100 or abs(means * 100 - math.floor(means * 100) - 0.5) < 1e-9


def test_json_roundtrip_is_exact_and_idempotent(spark, odd_dir, tmp_path):
    target = str(tmp_path / "gdp_json")
    first = sorted(tuple(r) for r in gdp.gdp_json_roundtrip(spark, odd_dir, target).collect())
    second = sorted(tuple(r) for r in gdp.gdp_json_roundtrip(spark, odd_dir, target).collect())
    want = sorted(tuple(r) for r in gdp.gdp_transform(spark, odd_dir).collect())
    assert first == want == second


def test_changes_between_revisions(spark):
    rows = spark.createDataFrame(
        [(1, 1, "Erland", 100.0), (1, 4, "ERLAND", 7.0), (3, 1, "erland", 150.0), (2, 1, "Atlantis", 0.0),
         (3, 2, "Atlantis", 2.0), (3, 3, None, 9.0)], "page_id long, row_pos int, Country string, GDP_USD_billion double")
    pages = spark.createDataFrame([(1, "2024-03-01"), (2, "2024-01-01"), (3, "2024-02-01")],
                                  "page_id long, fetched_at string")
    got = {tuple(r) for r in gdp.revision_changes(rows, pages).collect()}
    assert got == {(3, "erland", 150.0, None, None, None, None), (1, "erland", 100.0, 3, 150.0, -50.0, -100 / 3),
                   (2, "atlantis", 0.0, None, None, None, None), (3, "atlantis", 2.0, 2, 0.0, 2.0, None)}


def test_pages_without_rows_are_reported(spark, small_dir, tmp_path):
    assert {r.page_id for r in gdp.gdp_transform(spark, small_dir, str(tmp_path)).collect()} == {1}
    report = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/page_report").collect()}
    assert report == {(2, "no_main_table"), (3, "no_imf_column")}


def test_countries_get_their_continents(spark, small_dir):
    got = {r.country: (r.region, r.matched) for r in gdp.country_region_lookup(spark, small_dir).collect()}
    assert got["Erland"] == ("Europe", True) and got["Umdoene"] == ("Africa", True) and got["Atlantis"] == ("Atlantis", False)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revision_changes_of_stored_pages(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    times = {r.page_id: (r.fetched_at, r.page_id) for r in spark.read.parquet(f"{data}/gdp_pages.parquet").collect()}
    first = {}
    for r in sorted(gdp.gdp_transform(spark, data).collect(), key=lambda r: r.row_pos):
        if r.Country is not None:
            first.setdefault((r.Country.lower(), r.page_id), r.GDP_USD_billion)
    want, last = set(), {}
    for country, page in sorted(first, key=lambda k: times[k[1]]):
        before = last.get(country, (None, None))
        want.add((page, country, first[country, page], *before))
        last[country] = page, first[country, page]
    assert {tuple(r)[:5] for r in gdp.gdp_revision_changes(spark, data).collect()} == want

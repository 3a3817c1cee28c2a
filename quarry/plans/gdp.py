"""GDP ETL over saved encyclopedia pages: HTML table -> clean numbers -> regions -> reports.

Each saved page revision is processed on its own.  The main table is the
first whose caption contains ``GDP forecast`` (exact case) and ``by country``
(any case); its first row is the header, later rows become header-keyed
records.  The IMF column (first header starting with ``IMF``, any case) holds
GDP in millions of US dollars; values are cleaned, scaled to billions and
rounded, countries are mapped to continents, and two reports follow: the
countries at 100 billion or more, and the mean of each region's five largest
economies.

Two variants store the cleaned rows differently: as JSON records
(``gdp_etl_json``) or as a typed catalog table queried with SQL
(``gdp_etl_stored``).  Pages lacking the main table or the IMF column are
reported per page and skipped, or fail the run in strict mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import clean_numeric, round_half_even
from quarry.operators.lookup import normalized_name, region_lookup
from quarry.operators.outputs import write_reports
from quarry.operators.text_counts import top_per_group
from quarry.session import work_dir
from quarry.sources.files import read_json, write_json
from quarry.sources.html import html_tables
from quarry.sources.tables import read_table

COUNTRY_HEADER = "Country/Territory"
VALUE_PREFIX = "IMF"
TOTAL_ROW = "World"
HIGH_GDP_BILLIONS = 100.0
TOP_N = 5
TRANSFORM_SCHEMA = ("page_id bigint, row_pos int, Country string, Region string, "
                    "GDP_USD_billion double")
STORED_TABLE = "gdp_by_country"


class PageValidationError(RuntimeError):
    """Raised in strict mode when some page lacks the main table or the IMF column."""


def is_main_caption(caption: Column) -> Column:
    """Caption holds ``GDP forecast`` exactly and ``by country`` in any case."""
    return caption.contains("GDP forecast") & F.lower(caption).contains("by country")


PAGE_SCHEMA = "page_id bigint, url string, html string"


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gdp_pages", PAGE_SCHEMA).select("page_id", "html")


def locate_main_tables(pages: DataFrame) -> DataFrame:
    """Per page, the first table whose caption marks it as the GDP-by-country table.

    Output: ``page_id, table_index, caption, found, rows`` with one row per
    page; ``found`` is false (and the rest NULL) when no table qualifies.
    """
    tables = html_tables(pages).filter(is_main_caption(F.col("caption")))
    first = tables.groupBy("page_id").agg(
        F.min_by(F.struct("table_index", "caption", "rows"), F.col("table_index")).alias("t"))
    ids = pages.select(F.col("page_id").cast("long").alias("page_id"))
    return ids.join(first, "page_id", "left").select(
        "page_id", F.col("t.table_index").alias("table_index"), F.col("t.caption").alias("caption"),
        F.col("t").isNotNull().alias("found"), F.col("t.rows").alias("rows"))


def _last_wins_record(header: Column, cells: Column) -> Column:
    """Map header[i] -> cells[i] for i below the shorter length; a repeated name keeps its last cell.

    Headers without repeats (the usual case) take a native ``map_from_arrays``;
    only rows of a table with a repeated header name take the slower path
    that drops every entry whose name occurs again later.
    """
    m = F.least(F.size(header), F.size(cells))
    names, values = F.slice(header, 1, m), F.slice(cells, 1, m)
    idx = F.sequence(F.lit(0), m - 1)
    keep = F.filter(idx, lambda i: ~F.exists(F.sequence(i + 1, m - 1),
                                             lambda j: (j > i) & (j < m) & (header[j] == header[i])))
    entries = F.transform(keep, lambda i: F.struct(header[i].alias("key"), cells[i].alias("value")))
    return (F.when(m <= 0, F.create_map().cast("map<string,string>"))
            .when(F.size(F.array_distinct(names)) == m, F.map_from_arrays(names, values))
            .otherwise(F.map_from_entries(entries)))


def table_records(main: DataFrame) -> DataFrame:
    """Header-keyed records of each main table: ``page_id, row_pos, record, header``."""
    found = main.filter(F.col("found") & (F.size("rows") > 0))
    rows = found.select("page_id", F.get("rows", 0).alias("header"),
                        F.posexplode(F.slice("rows", 2, F.size("rows"))).alias("_i", "cells"))
    return rows.select("page_id", (F.col("_i") + 1).cast("int").alias("row_pos"),
                       _last_wins_record(F.col("header"), F.col("cells")).alias("record"), "header")


def value_column(header: Column, prefix: str = VALUE_PREFIX) -> Column:
    """First header name, left to right, whose upper-cased form starts with ``prefix``."""
    return F.get(F.filter(header, lambda h: F.upper(h).startswith(prefix)), 0)


def transform_records(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Records -> ``page_id, row_pos, Country, Region, GDP_USD_billion``.

    Drops the world total and rows whose value is missing or unparseable.
    Regions come from the alias table; unmatched names are their own region.
    """
    with_col = records.withColumn("_imf", value_column(F.col("header"))).filter(F.col("_imf").isNotNull())
    raw = with_col.select("page_id", "row_pos",
                          F.col("record")[COUNTRY_HEADER].alias("Country"),
                          F.element_at(F.col("record"), F.col("_imf")).alias("_raw"))
    gdp = round_half_even(clean_numeric(F.col("_raw")) / F.lit(1000.0), 2)
    cleaned = (raw.withColumn("GDP_USD_billion", gdp)
               .filter(~F.col("Country").eqNullSafe(TOTAL_ROW) & F.col("GDP_USD_billion").isNotNull()))
    table = aliases.select(normalized_name(F.col("alias")).alias("_key"), F.col("region").alias("_region"))
    joined = cleaned.join(table, normalized_name(F.col("Country")) == F.col("_key"), "left")
    region = F.when(F.col("_key").isNotNull(), F.col("_region")).otherwise(F.col("Country"))
    return joined.select("page_id", "row_pos", "Country", region.alias("Region"), "GDP_USD_billion")


def page_status(main: DataFrame) -> DataFrame:
    """Per page: ``status`` is ok, no_main_table or no_imf_column."""
    header = F.coalesce(F.get("rows", 0), F.array().cast("array<string>"))
    return main.select("page_id", F.when(~F.col("found"), "no_main_table")
                       .when(value_column(header).isNull(), "no_imf_column").otherwise("ok").alias("status"))


def validate_pages(main: DataFrame, records: DataFrame, transformed: DataFrame) -> DataFrame:
    """Per page: its status, record and clean-row counts."""
    n_rec = records.groupBy("page_id").agg(F.count(F.lit(1)).alias("n_records"))
    n_rows = transformed.groupBy("page_id").agg(F.count(F.lit(1)).alias("n_rows"))
    status = F.col("status")
    out = page_status(main).join(n_rec, "page_id", "left").join(n_rows, "page_id", "left")
    return out.select("page_id", "status",
                      F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
                      F.when(status == "ok", F.coalesce("n_rows", F.lit(0))).otherwise(0)
                      .cast("long").alias("n_rows"))


def _stages(spark: SparkSession, data_dir: str, materialize: bool = False):
    """Main tables, records and cleaned rows of every page.

    Jobs with several outputs ``materialize`` the main tables (one row per
    page) with a checkpoint to the shared folder, so pages are parsed once.
    """
    main = locate_main_tables(_pages(spark, data_dir))
    if materialize:
        main = main.checkpoint(eager=True)
    records = table_records(main)
    aliases = read_table(spark, data_dir, "country_regions")
    return main, records, transform_records(records, aliases)


def high_gdp_report(rows: DataFrame, threshold: float = HIGH_GDP_BILLIONS) -> DataFrame:
    """Rows at or above ``threshold`` billion, ranked per page (largest first)."""
    kept = rows.filter(F.col("GDP_USD_billion") >= threshold)
    w = Window.partitionBy("page_id").orderBy(F.col("GDP_USD_billion").desc(), F.col("Country").asc(),
                                              F.col("row_pos").asc())
    return kept.select("page_id", F.row_number().over(w).cast("int").alias("rank"), "Country",
                       "Region", "GDP_USD_billion")


def region_rank(rows: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` largest economies per page and region, numbered from 1."""
    order = [F.col("GDP_USD_billion").desc(), F.col("Country").asc(), F.col("row_pos").asc()]
    top = top_per_group(rows.filter(F.col("Region").isNotNull()), ["page_id", "Region"], order, n, "rn")
    return top.select("page_id", "Region", "rn", "Country", "GDP_USD_billion")


def regional_top_mean(rows: DataFrame, n: int = TOP_N,
                      column: str = "Top5_Avg_GDP_USD_billion") -> DataFrame:
    """Mean of each page and region's ``n`` largest values, rounded half to even."""
    top = region_rank(rows, n)
    return (top.groupBy("page_id", "Region").agg(F.avg("GDP_USD_billion").alias("_m"))
            .select("page_id", "Region", round_half_even(F.col("_m"), 2).alias(column)))


# --------------------------------------------------------------------------- jobs

def gdp_table_locate(spark, data_dir):
    """Per page: index and caption of the main GDP table, or a reported miss."""
    main = locate_main_tables(_pages(spark, data_dir))
    return main.select("page_id", F.col("table_index").cast("int"), "caption", "found")


def gdp_table_records(spark, data_dir):
    """Header-keyed records of every page's main table, footnotes removed."""
    main = locate_main_tables(_pages(spark, data_dir))
    return table_records(main).select("page_id", "row_pos", "record")


def country_region_lookup(spark, data_dir):
    """Every country name in the GDP tables with its continent (unmatched keep themselves)."""
    main = locate_main_tables(_pages(spark, data_dir))
    records = table_records(main).select(F.col("record")[COUNTRY_HEADER].alias("Country"))
    aliases = read_table(spark, data_dir, "country_regions")
    return region_lookup(records, "Country", aliases)


def gdp_transform(spark, data_dir, output_dir: str | None = None):
    """Cleaned ``page_id, row_pos, Country, Region, GDP_USD_billion`` rows.

    Pages that give none, because they lack the main table or its IMF column,
    are listed in ``page_report`` below ``output_dir``.  Pages are parsed once for both.
    """
    main, _, transformed = _stages(spark, data_dir, materialize=True)
    write_reports({"page_report": page_status(main).where("status != 'ok'")}, output_dir or work_dir(spark, "gdp-transform"))
    return transformed


def revision_changes(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Each country's GDP in every saved page beside its value in the latest earlier page that lists it."""
    first = rows.where(F.col("Country").isNotNull()).groupBy("page_id", F.lower("Country").alias("country")).agg(
        F.min_by("GDP_USD_billion", "row_pos").alias("gdp"))
    times = pages.groupBy("page_id").agg(F.min("fetched_at").alias("fetched_at"))
    earlier = Window.partitionBy("country").orderBy("fetched_at", "page_id")
    change = F.col("gdp") - F.col("prev_gdp")
    return (first.join(times, "page_id")
            .withColumns({"prev_page_id": F.lag("page_id").over(earlier), "prev_gdp": F.lag("gdp").over(earlier)})
            .select("page_id", "country", "gdp", "prev_page_id", "prev_gdp", change.alias("change"),
                    F.when(F.col("prev_gdp") != 0, 100 * change / F.col("prev_gdp")).alias("change_pct")))


def gdp_revision_changes(spark, data_dir):
    """How every country's GDP changed from one saved revision of the page to the next."""
    pages = read_table(spark, data_dir, "gdp_pages").select("page_id", "fetched_at")
    return revision_changes(_stages(spark, data_dir)[2], pages)


def gdp_high_gdp_report(spark, data_dir, threshold: float = HIGH_GDP_BILLIONS):
    """Per page, countries whose rounded GDP is at least ``threshold`` billion, ranked."""
    return high_gdp_report(_stages(spark, data_dir)[2], threshold)


def gdp_region_rank(spark, data_dir, n: int = TOP_N):
    """The ``n`` largest economies of each page and region."""
    return region_rank(_stages(spark, data_dir)[2], n)


def gdp_page_validation(spark, data_dir, strict: bool = False):
    """Per page: is the main table there, has it an IMF column, how many rows survive.

    In strict mode the run fails when any page is not ``ok``.
    """
    main, records, transformed = _stages(spark, data_dir)
    report = validate_pages(main, records, transformed)
    if strict:
        bad = report.filter(F.col("status") != "ok").limit(1).collect()
        if bad:
            raise PageValidationError(f"page {bad[0]['page_id']}: {bad[0]['status']}")
    return report


def gdp_json_roundtrip(spark, data_dir, path: str | None = None):
    """Write the cleaned rows as JSON records (replacing the folder) and read them back."""
    target = path or work_dir(spark, "gdp-json") + "/gdp_json"
    write_json(_stages(spark, data_dir)[2], target)
    return read_json(spark, target, TRANSFORM_SCHEMA)


def gdp_etl_json(spark, data_dir, output_dir: str | None = None, strict: bool = False):
    """Whole GDP job, file variant.

    Writes under ``output_dir``: ``gdp_json`` (the cleaned rows as JSON
    records), ``high_gdp`` (countries at 100 billion or more) and
    ``page_report`` (pages lacking the main table or the IMF column).  Returns
    the regional report: mean of the five largest economies per page and
    region, rounded half to even.
    """
    out = (output_dir or work_dir(spark, "gdp-etl-json")).rstrip("/")
    main, records, transformed = _stages(spark, data_dir, materialize=True)
    report = validate_pages(main, records, transformed)
    problems = report.filter(F.col("status") != "ok")
    problems.write.mode("overwrite").parquet(f"{out}/page_report")
    if strict:
        bad = spark.read.parquet(f"{out}/page_report").limit(1).collect()
        if bad:
            raise PageValidationError(f"page {bad[0]['page_id']}: {bad[0]['status']}")
    write_json(transformed, f"{out}/gdp_json")
    stored = read_json(spark, f"{out}/gdp_json", TRANSFORM_SCHEMA)
    high_gdp_report(stored).write.mode("overwrite").parquet(f"{out}/high_gdp")
    return regional_top_mean(stored)


REGION_TOP_MEAN_SQL = """
WITH ranked AS (
    SELECT page_id, Region, GDP_USD_billion,
           ROW_NUMBER() OVER (PARTITION BY page_id, Region
                              ORDER BY GDP_USD_billion DESC, Country, row_pos) AS rn
    FROM {table}
    WHERE Region IS NOT NULL
)
SELECT page_id, Region, ROUND(AVG(GDP_USD_billion), 2) AS GDP_USD_billion
FROM ranked WHERE rn <= 5
GROUP BY page_id, Region
"""

HIGH_GDP_SQL = """
SELECT page_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY page_id
                               ORDER BY GDP_USD_billion DESC, Country, row_pos) AS INT) AS rank,
       Country, Region, GDP_USD_billion
FROM {table}
WHERE GDP_USD_billion >= 100
"""


def replace_stored_table(spark: SparkSession, rows: DataFrame, database: str = "quarry_gdp",
                         table: str = STORED_TABLE) -> str:
    """Drop and recreate the typed table, then load every row in one bulk insert."""
    if not spark.catalog.databaseExists(database):
        location = work_dir(spark, "gdp-db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    name = f"{database}.{table}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} (page_id BIGINT, row_pos INT, Country STRING, "
              f"Region STRING, GDP_USD_billion DOUBLE) USING parquet")
    rows.select("page_id", F.col("row_pos").cast("int"), "Country", "Region",
                F.col("GDP_USD_billion").cast("double")).write.insertInto(name)
    return name


def gdp_etl_stored(spark, data_dir, output_dir: str | None = None, strict: bool = False,
                   database: str = "quarry_gdp"):
    """Whole GDP job, table variant: replace the stored table, then report by SQL over it.

    Writes ``high_gdp``, ``region_top_mean`` and ``page_report`` under
    ``output_dir``; returns the regional report from there, so a later run may
    replace the table.  Means are rounded half away from zero, as SQL ``ROUND`` does.
    """
    out = (output_dir or work_dir(spark, "gdp-etl-stored")).rstrip("/")
    main, records, transformed = _stages(spark, data_dir, materialize=True)
    report = validate_pages(main, records, transformed)
    report.filter(F.col("status") != "ok").write.mode("overwrite").parquet(f"{out}/page_report")
    if strict:
        bad = spark.read.parquet(f"{out}/page_report").limit(1).collect()
        if bad:
            raise PageValidationError(f"page {bad[0]['page_id']}: {bad[0]['status']}")
    name = replace_stored_table(spark, transformed, database)
    spark.sql(HIGH_GDP_SQL.format(table=name)).write.mode("overwrite").parquet(f"{out}/high_gdp")
    spark.sql(REGION_TOP_MEAN_SQL.format(table=name)).write.mode("overwrite").parquet(f"{out}/region_top_mean")
    return spark.read.parquet(f"{out}/region_top_mean")

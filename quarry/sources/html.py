"""HTML table extraction from saved web pages.

Pages arrive as rows ``(page_id, html)``.  A ``mapInPandas`` stage parses each
page once with the standard library's ``html.parser`` and emits one row per
``<table>``: its position among the page's tables, its caption text and its
rows as arrays of cell texts.  Everything after that (choosing the main
table, headers, records, cleaning) is native Spark.

Text rules: a caption's text nodes are stripped and joined with no
separator, footnote ``<sup>`` markers included; a cell's text is the same but
with ``<sup>`` elements and their content removed.  ``th`` and ``td`` count
alike; rows with no cells are dropped.  Entities are decoded.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType)

from quarry.operators.partitioning import ensure_parallelism

TABLE_SCHEMA = StructType([
    StructField("page_id", LongType()),
    StructField("table_index", IntegerType()),
    StructField("caption", StringType()),
    StructField("rows", ArrayType(ArrayType(StringType()))),
])


class TableCollector(HTMLParser):
    """Collects every table of one document: caption text and rows of cell texts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[dict] = []
        self.open: list[dict] = []
        self.caption_depth = 0
        self.sup_depth = 0
        self.text: list[str] = []

    def _table(self):
        return self.open[-1] if self.open else None

    def _close_cell(self, t):
        self.caption_depth = self.sup_depth = 0  # an element left open ends with its cell
        if t["cell"] is not None:
            t["row"].append("".join(t["cell"]))
            t["cell"] = None

    def _close_row(self, t):
        self._close_cell(t)
        if t["row"] is not None:
            if t["row"]:
                t["rows"].append(t["row"])
            t["row"] = None

    def handle_starttag(self, tag, attrs):
        self._end_text()
        t = self._table()
        if tag == "table":
            table = {"caption": None, "caption_parts": None, "rows": [], "row": None, "cell": None}
            self.tables.append(table)
            self.open.append(table)
        elif t is None:
            return
        elif tag == "caption":
            self.caption_depth += 1
            if t["caption_parts"] is None:
                t["caption_parts"] = []
        elif tag == "tr":
            self._close_row(t)
            t["row"] = []
        elif tag in ("td", "th"):
            if t["row"] is None:
                t["row"] = []
            self._close_cell(t)
            t["cell"] = []
        elif tag == "sup":
            self.sup_depth += 1

    def handle_endtag(self, tag):
        self._end_text()
        t = self._table()
        if t is None:
            return
        if tag == "table":
            self._close_row(t)
            if t["caption_parts"] is not None:
                t["caption"] = "".join(t["caption_parts"])
            self.open.pop()
        elif tag == "caption":
            self.caption_depth = max(0, self.caption_depth - 1)
        elif tag == "tr":
            self._close_row(t)
        elif tag in ("td", "th"):
            self._close_cell(t)
        elif tag == "sup":
            self.sup_depth = max(0, self.sup_depth - 1)

    def handle_data(self, data):
        self.text.append(data)

    def handle_comment(self, data):
        self._end_text()

    def _end_text(self):
        """Take in a text node, which the parser may have delivered in parts."""
        text, t = "".join(self.text).strip(), self._table()
        self.text = []
        if t is None or not text:
            return
        if self.caption_depth and t["caption_parts"] is not None:
            t["caption_parts"].append(text)
        elif t["cell"] is not None and not self.sup_depth:
            t["cell"].append(text)

    def finish(self):
        self.close()
        self._end_text()
        while self.open:
            self.handle_endtag("table")
        return [(i, t["caption"], t["rows"]) for i, t in enumerate(self.tables)]


def parse_tables(html: str | None) -> list[tuple]:
    """``(table_index, caption, rows)`` for every table of one document."""
    if not html:
        return []
    collector = TableCollector()
    collector.feed(html)
    return collector.finish()


def _tables_of_batches(batches):
    for batch in batches:
        out = {"page_id": [], "table_index": [], "caption": [], "rows": []}
        for page_id, html in zip(batch["page_id"], batch["html"]):
            for index, caption, rows in parse_tables(html):
                out["page_id"].append(page_id)
                out["table_index"].append(index)
                out["caption"].append(caption)
                out["rows"].append(rows)
        yield pd.DataFrame(out)


def html_tables(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per table of every page: ``page_id, table_index, caption, rows``."""
    src = pages.select(pages[id_col].cast("long").alias("page_id"), pages[html_col].alias("html"))
    return ensure_parallelism(src).mapInPandas(_tables_of_batches, TABLE_SCHEMA)


# Workers unpickle the parser by value, so they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

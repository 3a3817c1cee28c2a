"""Dimension lookups: name-to-region aliases and first-matching interval labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import strip_space


def normalized_name(col: Column) -> Column:
    """Comparison key for names: surrounding white space removed, Unicode lower case."""
    return F.lower(strip_space(col))


def region_lookup(names: DataFrame, name_col: str, aliases: DataFrame, alias_col: str = "alias",
                  region_col: str = "region", keep_unmatched: bool = True) -> DataFrame:
    """Map each distinct name to a region through an alias table.

    Names and aliases match when equal after :func:`normalized_name`; aliases
    are unique under it, so a name matches at most once.  Unmatched names keep
    themselves as region (``keep_unmatched``) or get NULL.  Output:
    ``country, region, matched``.  Names are made distinct before the join.
    """
    distinct = names.select(F.col(name_col).alias("country")).filter(F.col("country").isNotNull()).distinct()
    table = aliases.select(normalized_name(F.col(alias_col)).alias("_key"),
                           F.col(region_col).alias("_region"))
    joined = distinct.join(table,
                           normalized_name(F.col("country")) == F.col("_key"), "left")
    matched = F.col("_key").isNotNull()
    region = F.when(matched, F.col("_region")).otherwise(F.col("country") if keep_unmatched else F.lit(None))
    return joined.select("country", region.alias("region"), matched.alias("matched"))


def first_interval_label(value: Column, intervals: list[tuple[str, date | None, date | None]]) -> Column:
    """Label of the first interval, in list order, holding ``value`` (bounds inclusive).

    ``None`` as a bound means open-ended.  A short literal ``CASE`` chain: no
    join, no shuffle.
    """
    out = None
    for label, start, end in intervals:
        cond = F.lit(True)
        if start is not None:
            cond = cond & (value >= F.lit(start))
        if end is not None:
            cond = cond & (value <= F.lit(end))
        cond = value.isNotNull() & cond
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")

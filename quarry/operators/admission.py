"""Review admission: parse, first-arrival deduplication, period labels and per-group quotas.

The rules, in order: a block that does not parse is counted and skipped; per
device, a block whose ``(review_date, content)`` appeared earlier on that
device is dropped; blocks outside every period are dropped; per
``(device, period)`` blocks are admitted in arrival order until the quota is
reached.

The same functions serve the whole-table batch form and each micro-batch of
the streaming form.  For the stream, the state is the set of rows admitted so
far: a later duplicate of an admitted review is dropped by an anti join, and
the quota left per group is the quota minus its admitted count.  Keeping only
admitted rows is enough, because a review that was seen but not admitted
either had no period (and never will) or met a full quota (which stays full).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.reviews import korean_date, star_rating
from quarry.operators.lookup import first_interval_label
from quarry.operators.partitioning import ensure_parallelism
from quarry.operators.text_counts import top_per_group
from quarry.sources.review_html import block_pieces

# The product-redesign periods: label, first day, last day (None: open-ended).
PERIODS = [
    ("개편_이전", date(2023, 1, 1), date(2025, 9, 22)),
    ("개편_직후_반발", date(2025, 9, 23), date(2025, 12, 31)),
    ("원복_완료_후", date(2026, 1, 1), None),
]
QUOTA = 500

REVIEW_BLOCK_SCHEMA = "arrival_seq bigint, device string, fetched_at timestamp, html string"
ADMITTED_COLUMNS = ["device", "arrival_seq", "review_date", "rating", "period", "content"]


def parse_blocks(blocks: DataFrame, classes: dict[str, str] | None = None) -> DataFrame:
    """Every block with its parsed fields and the reason it is broken (NULL when it parses).

    Output: ``arrival_seq, device, review_date, rating, content, reason``.
    Reasons, first that applies: ``no_date``, ``no_body``, ``bad_date``.
    """
    src = ensure_parallelism(blocks.select("arrival_seq", "device", "html"))
    f = block_pieces(src, classes)
    review_date = korean_date(F.col("date_text"))
    reason = (F.when(F.col("date_text").isNull(), "no_date")
              .when(F.col("body").isNull(), "no_body")
              .when(review_date.isNull(), "bad_date"))
    return f.select("arrival_seq", "device", review_date.alias("review_date"),
                    star_rating(F.col("stars_label")).alias("rating"),
                    F.col("body").alias("content"), reason.alias("reason"))


def parsed_only(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def broken_counts(parsed: DataFrame) -> DataFrame:
    """Broken blocks per ``(device, reason)``."""
    return (parsed.filter(F.col("reason").isNotNull()).groupBy("device", "reason")
            .agg(F.count(F.lit(1)).alias("n")))


def first_arrivals(parsed: DataFrame) -> DataFrame:
    """One row per ``(device, review_date, content)``: the block with the smallest arrival_seq.

    A partial aggregation, so a review copied many times is reduced inside
    every task before the shuffle.
    """
    first = parsed.groupBy("device", "review_date", "content").agg(
        F.min_by(F.struct("arrival_seq", "rating"), F.col("arrival_seq")).alias("f"))
    return first.select("device", "review_date", "content", F.col("f.arrival_seq").alias("arrival_seq"),
                        F.col("f.rating").alias("rating"))


def with_period(df: DataFrame, periods=PERIODS) -> DataFrame:
    return df.withColumn("period", first_interval_label(F.col("review_date"), periods))


def admit(candidates: DataFrame, quota: int = QUOTA, used: DataFrame | None = None) -> DataFrame:
    """Admit candidates per ``(device, period)`` in arrival order up to the quota.

    ``used`` holds ``device, period, used`` counts already admitted (stream
    state).  ``slot`` numbers the admitted rows of a group from ``used + 1``.
    The row number is limited by a literal ``quota``, which Spark runs as a
    per-partition group limit ahead of the shuffle.
    """
    ranked = top_per_group(candidates, ["device", "period"],
                           [F.col("arrival_seq").asc()], quota, "_rn")
    if used is not None:
        ranked = ranked.join(used, ["device", "period"], "left").withColumn(
            "used", F.coalesce(F.col("used"), F.lit(0)))
    else:
        ranked = ranked.withColumn("used", F.lit(0))
    kept = ranked.filter(F.col("_rn") + F.col("used") <= quota)
    return kept.withColumn("slot", (F.col("_rn") + F.col("used")).cast("int")).drop("_rn", "used")


def admit_batch(blocks: DataFrame, quota: int = QUOTA, periods=PERIODS,
                classes: dict[str, str] | None = None) -> DataFrame:
    """The whole feed at once: parse, dedup, period, quota.  Adds ``slot``."""
    parsed = parsed_only(parse_blocks(blocks, classes))
    candidates = with_period(first_arrivals(parsed), periods).filter(F.col("period").isNotNull())
    return admit(candidates, quota)

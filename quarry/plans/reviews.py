"""App-review contrast jobs: collect scraped reviews, label sentiment, extract nouns, score keywords.

Scraped review blocks of two devices arrive in arrival order.  Collection
parses each block, drops repeats per device, labels the product-redesign
period, and admits at most 500 reviews per device and period; it runs as a
resumable stream (``review_collect``) or, with the same result, over the
whole table at once (``review_quota_batch``).  Admitted reviews are labelled
positive (4 stars and up) or negative (2 and below), their nouns extracted,
and each (period, sentiment) group's words are contrasted with all other
reviews by log-odds z-scores.

Downstream jobs start from the batch admission, which admits exactly the
rows the stream does (the test suite checks this), so they need no stream.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.korean import (EXCLUDED_NOUNS, KEYWORD_STOP_WORDS, noun_reader, without_excluded,
                                     hangul_terms, keep_terms)
from quarry.functions.reviews import sentiment
from quarry.operators import admission
from quarry.operators.keywords import keyword_weights, log_odds_scores, top_keywords
from quarry.operators.outputs import write_reports
from quarry.operators.text_counts import term_counts, top_terms
from quarry.operators.topics import with_topics
from quarry.session import work_dir
from quarry.sources.files import data_files, read_csv, read_csv_by_name, write_csv
from quarry.sources.tables import read_table, stream_source
from quarry.streaming import review_feed

GROUPS = ["period", "sentiment"]
SENTIMENT_SCHEMA = ("device string, arrival_seq bigint, review_date date, rating double, "
                    "period string, content string, sentiment string")
ALPHA0 = 200.0
Z_MIN = 1.96
TOP_KEYWORDS = 100
TABLE = "review_blocks"


def _blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def label_sentiment(admitted: DataFrame) -> DataFrame:
    """Positive or negative from the rating; neutral and unrated reviews are dropped."""
    labelled = admitted.withColumn("sentiment", sentiment(F.col("rating")))
    return labelled.filter(F.col("sentiment").isNotNull()).select(
        "device", "arrival_seq", "review_date", "rating", "period", "content", "sentiment")


def stack_devices(frames: list[DataFrame]) -> DataFrame:
    """Stack per-device frames by column name, keeping every row (no cross-device dedup).

    For feeds that arrive as one frame per device; columns one frame lacks are NULL.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def admitted_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return admission.admit_batch(_blocks(spark, data_dir))


def sentiment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_sentiment(admitted_batch(spark, data_dir).drop("slot"))


def with_nouns(labelled: DataFrame, dictionary: DataFrame, excluded: list[str] = EXCLUDED_NOUNS) -> DataFrame:
    """Add ``nouns``: the review's nouns, without the excluded ones, joined with spaces."""
    nouns = without_excluded(noun_reader(dictionary)(F.col("content")), excluded)
    return labelled.withColumn("nouns", F.array_join(nouns, " "))


def noun_dictionary(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "korean_words")


def noun_counts(with_noun_text: DataFrame, stop_words=KEYWORD_STOP_WORDS) -> DataFrame:
    """Nouns of two or more characters outside the stop list, counted per period and sentiment."""
    terms = with_noun_text.select(*GROUPS, keep_terms(F.split(F.col("nouns"), " "), stop_words)
                                  .alias("terms"))
    return term_counts(terms, GROUPS, "terms")


def group_sizes(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy(*GROUPS).agg(F.count(F.lit(1)).alias("n"))


def keywords_from_counts(counts: DataFrame, sizes: DataFrame, alpha0: float = ALPHA0,
                         z_min: float = Z_MIN, top: int = TOP_KEYWORDS) -> DataFrame:
    scores = log_odds_scores(counts, GROUPS, alpha0=alpha0)
    ranked = top_keywords(scores, GROUPS, z_min, top)
    return ranked.join(sizes.withColumnRenamed("n", "group_reviews"), GROUPS).select(
        *GROUPS, "term", "count_group", "count_rest", "z", "rank", "group_reviews")


# --------------------------------------------------------------------------- collection

def parsed_reviews(spark: SparkSession, data_dir: str, classes: dict[str, str] | None = None) -> DataFrame:
    """Date, rating and text of every block that parses."""
    parsed = admission.parse_blocks(_blocks(spark, data_dir), classes)
    return admission.parsed_only(parsed).select("arrival_seq", "device", "review_date", "rating",
                                                "content")


def review_block_parse(spark, data_dir, classes: dict[str, str] | None = None, output_dir: str | None = None):
    """Date, rating and text of every block that parses, with a count of the others.

    Blocks are parsed once, into ``blocks`` below ``output_dir``.  The result
    and the report ``broken_blocks`` (number per device and reason) come from there.
    """
    out = (output_dir or work_dir(spark, "review-parse")).rstrip("/")
    admission.parse_blocks(_blocks(spark, data_dir), classes).write.mode("overwrite").parquet(f"{out}/blocks")
    parsed = spark.read.parquet(f"{out}/blocks")
    write_reports({"broken_blocks": admission.broken_counts(parsed)}, out)
    return admission.parsed_only(parsed).select("arrival_seq", "device", "review_date", "rating", "content")


def review_broken_blocks(spark, data_dir, classes: dict[str, str] | None = None):
    """Blocks that cannot be parsed, counted per device and reason."""
    return admission.broken_counts(admission.parse_blocks(_blocks(spark, data_dir), classes))


def review_period_assign(spark, data_dir, periods=admission.PERIODS):
    """The redesign period holding each parsed review's date, or NULL outside all periods."""
    parsed = parsed_reviews(spark, data_dir)
    return admission.with_period(parsed, periods).select("arrival_seq", "device", "review_date",
                                                         "period")


def review_quota_batch(spark, data_dir, quota: int = admission.QUOTA):
    """Batch admission: the first ``quota`` deduplicated in-period reviews per device and period."""
    admitted = admission.admit_batch(_blocks(spark, data_dir), quota)
    return admitted.select("device", "period", "slot", "arrival_seq", "review_date", "rating",
                           "content")


def review_collect(spark, data_dir, root: str | None = None, quota: int = admission.QUOTA):
    """Streaming collection over the review feed; returns every admitted block.

    Also writes one CSV folder per device (header ``date,rating,period,content``)
    and broken-block counts below ``root``; rerunning with the same ``root``
    resumes and adds only new rows.
    """
    target = root or work_dir(spark, "review-collect")
    source, glob = stream_source(spark, data_dir, TABLE)
    return review_feed.collect_reviews(spark, source, target, glob=glob, quota=quota)


def review_stream_dedup(spark, data_dir, root: str | None = None):
    """First arrival of each review per device, read as a stream."""
    target = root or work_dir(spark, "review-dedup")
    source, glob = stream_source(spark, data_dir, TABLE)
    kept = review_feed.dedup_reviews(spark, source, target, glob=glob)
    return kept.select("device", "review_date", "content", "arrival_seq", "rating")


def review_stream_progress(spark, data_dir, root: str | None = None, quota: int = admission.QUOTA):
    """Running admitted counts per device and period over the admitted-review stream."""
    target = (root or work_dir(spark, "review-progress")).rstrip("/")
    source, glob = stream_source(spark, data_dir, TABLE)
    review_feed.collect_reviews(spark, source, target, glob=glob, quota=quota)
    devices = admission.parsed_only(admission.parse_blocks(_blocks(spark, data_dir))).select("device")
    return review_feed.admission_progress(spark, review_feed.FeedLayout(target), devices, quota)


def reaction_trend(reviews: DataFrame) -> DataFrame:
    """Ratings per device and month, and the change of the negative share since the last month with ratings."""
    positive, negative = sentiment(F.col("rating")) == "positive", sentiment(F.col("rating")) == "negative"
    months = reviews.groupBy("device", F.trunc("review_date", "month").alias("month")).agg(
        F.count("*").alias("n_reviews"), F.count("rating").alias("n_rated"), F.avg("rating").alias("mean_rating"),
        F.count_if(positive).alias("positive"), F.count_if(negative).alias("negative"))
    share = {c: F.try_divide(F.col(c), F.col("n_rated")) for c in ("positive", "negative")}
    # Months without ratings have no share, and last() skips them.
    earlier = Window.partitionBy("device").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return (months.withColumns({"positive_share": share["positive"], "negative_share": share["negative"]})
            .withColumn("negative_change", F.col("negative_share") - F.last("negative_share", ignorenulls=True).over(earlier))
            .drop("positive", "negative"))


def review_reaction_trend(spark, data_dir):
    """How ratings change from month to month on each device, over all distinct reviews."""
    return reaction_trend(admission.first_arrivals(parsed_reviews(spark, data_dir)))


def review_complaint_topics(spark, data_dir, topics: int = 10, seed: int = 42, output_dir: str | None = None):
    """The topic of every negative review, by its words, over all distinct reviews.

    Below ``output_dir``, ``leading_terms`` has the ten terms that most reviews of
    a topic share, and ``topic_periods`` its number of reviews per period.
    """
    out = (output_dir or work_dir(spark, "review-topics")).rstrip("/")
    negative = admission.first_arrivals(parsed_reviews(spark, data_dir)).where(sentiment(F.col("rating")) == "negative")
    terms = keep_terms(hangul_terms(F.col("content")), KEYWORD_STOP_WORDS + EXCLUDED_NOUNS)
    negative.select("device", "review_date", "content", terms.alias("terms")).write.mode("overwrite").parquet(f"{out}/negative")
    with_topics(spark.read.parquet(f"{out}/negative"), "terms", topics, seed).write.mode("overwrite").parquet(f"{out}/topics")
    found = spark.read.parquet(f"{out}/topics")
    shared = found.where("topic is not null").select("topic", F.explode(F.array_distinct("terms")).alias("term"))
    counts = shared.groupBy("topic", "term").agg(F.count("*").alias("n"))
    write_reports({"leading_terms": top_terms(counts, ["topic"], 10),
                   "topic_periods": admission.with_period(found).groupBy("topic", "period").agg(F.count("*").alias("n"))}, out)
    return found.select("device", "review_date", "content", "topic")


# --------------------------------------------------------------------------- transform and load

SAVED_SCHEMA = "date date, rating double, period string, content string"


def load_saved_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews saved as CSV below ``device=<name>`` folders, stacked by column name.

    Each file is read by its own header, so the order of its columns doesn't
    matter and a column that it lacks is NULL.
    """
    by_device: dict[str, list[str]] = {}
    for file in data_files(spark, folder):
        for part in unquote(file).split("/"):
            if part.startswith("device="):
                by_device.setdefault(part.removeprefix("device="), []).append(file)
    frames = [read_csv_by_name(spark, files, SAVED_SCHEMA).withColumn("device", F.lit(device))
              for device, files in sorted(by_device.items())]
    return stack_devices(frames or [spark.createDataFrame([], f"{SAVED_SCHEMA}, device string")]).select(
        "device", F.col("date").alias("review_date"), "rating", "period", "content")


def review_devices_stacked(spark, data_dir, saved: str | None = None):
    """The reviews of both devices from their saved CSV files.

    ``saved`` is the CSV folder of an earlier collection; without it, the feed
    is collected and saved first.
    """
    if saved is None:
        root = work_dir(spark, "review-saved")
        review_collect(spark, data_dir, root)
        saved = review_feed.FeedLayout(root).csv
    return load_saved_reviews(spark, saved)


def review_sentiment(spark, data_dir):
    """Admitted reviews of both devices, labelled positive or negative.

    The admitted table already holds every device's rows side by side, which
    is the stacked form; the same review admitted on two devices stays twice.
    """
    return label_sentiment(admitted_batch(spark, data_dir).drop("slot"))


def review_group_sizes(spark, data_dir):
    """Labelled reviews per period and sentiment."""
    return group_sizes(sentiment_rows(spark, data_dir))


def review_csv_roundtrip(spark, data_dir, path: str | None = None):
    """Write labelled reviews as CSV with header (replacing the folder) and read them back."""
    target = path or work_dir(spark, "review-csv") + "/reviews_csv"
    write_csv(sentiment_rows(spark, data_dir), target, header=True)
    return read_csv(spark, target, SENTIMENT_SCHEMA, header=True, multi_line=True)


def review_nouns(spark, data_dir, excluded=EXCLUDED_NOUNS):
    """Per labelled review, its nouns (user compounds kept, excluded nouns dropped) joined by spaces."""
    labelled = sentiment_rows(spark, data_dir)
    return with_nouns(labelled, noun_dictionary(spark, data_dir), excluded).select(
        "device", "arrival_seq", "period", "sentiment", "nouns")


def review_noun_counts(spark, data_dir):
    """Noun counts per period and sentiment (two or more characters, stop words removed)."""
    return noun_counts(with_nouns(sentiment_rows(spark, data_dir), noun_dictionary(spark, data_dir)))


def review_noun_counts_exact(spark, data_dir):
    """Occurrences of every dictionary noun per period and sentiment, to check the keyword chain row for row."""
    return review_noun_counts(spark, data_dir).select(*GROUPS, F.col("term").alias("noun"), F.col("n").cast("bigint"))


def review_keywords(spark, data_dir, alpha0: float = ALPHA0, z_min: float = Z_MIN,
                    top: int = TOP_KEYWORDS):
    """Each period and sentiment group's most distinctive nouns against all other reviews."""
    labelled = with_nouns(sentiment_rows(spark, data_dir), noun_dictionary(spark, data_dir))
    return keywords_from_counts(noun_counts(labelled), group_sizes(labelled), alpha0, z_min, top)


def review_keyword_weights(spark, data_dir):
    """Relative cloud weights of each group's keywords: z divided by the group's top z."""
    kw = review_keywords(spark, data_dir)
    return keyword_weights(kw, GROUPS).select(*GROUPS, "term", "z", "weight", "rank")


def review_word_log_odds(spark, data_dir, alpha0: float = ALPHA0, z_min: float = Z_MIN,
                         top: int = TOP_KEYWORDS):
    """Log-odds keywords with Hangul runs as terms (no analyzer), per period and sentiment."""
    labelled = sentiment_rows(spark, data_dir)
    stop = KEYWORD_STOP_WORDS + EXCLUDED_NOUNS
    terms = labelled.select(*GROUPS, keep_terms(hangul_terms(F.col("content")), stop).alias("terms"))
    counts = term_counts(terms, GROUPS, "terms")
    return keywords_from_counts(counts, group_sizes(labelled), alpha0, z_min, top)


def review_merge(spark, data_dir, path: str | None = None):
    """Stack devices, label sentiment, extract nouns, write one merged CSV; returns the rows."""
    target = path or work_dir(spark, "review-merge") + "/merged_csv"
    merged = with_nouns(review_sentiment(spark, data_dir), noun_dictionary(spark, data_dir))
    write_csv(merged, target, header=True)
    return read_csv(spark, target, SENTIMENT_SCHEMA + ", nouns string", header=True, multi_line=True)


def review_analysis(spark, data_dir, root: str | None = None):
    """Whole review job: stream collection, sentiment, nouns, merged CSV, keywords per group.

    Writes below ``root``: the collection run (admitted rows, per-device CSV,
    broken counts), ``merged_csv`` and ``keywords``.  Returns the keywords.
    """
    target = (root or work_dir(spark, "review-analysis")).rstrip("/")
    source, glob = stream_source(spark, data_dir, TABLE)
    admitted = review_feed.collect_reviews(spark, source, f"{target}/collect", glob=glob)
    labelled = with_nouns(label_sentiment(admitted), noun_dictionary(spark, data_dir))
    write_csv(labelled, f"{target}/merged_csv", header=True)
    merged = read_csv(spark, f"{target}/merged_csv", SENTIMENT_SCHEMA + ", nouns string",
                      header=True, multi_line=True)
    keywords = keywords_from_counts(noun_counts(merged), group_sizes(merged))
    keywords.write.mode("overwrite").parquet(f"{target}/keywords")
    return spark.read.parquet(f"{target}/keywords")

"""Labelled short-message vocabulary jobs.

Raw messages carry a sentiment label (``target``: 0 negative, 4 positive).
The jobs clean and tokenize the text, drop stop words, count terms per label,
report the most frequent terms, and draw an exact-size token sample per label
whose term counts become word-cloud weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import clean_text, remove_stop_words, tokenize
from quarry.operators.keywords import log_odds_scores, top_keywords
from quarry.operators.naive_bayes import cross_validated, fold_of
from quarry.operators.ordering import global_row_number
from quarry.operators.outputs import write_reports
from quarry.operators.partitioning import ensure_parallelism
from quarry.operators.sampling import exact_sample
from quarry.operators.text_counts import scaled_weights, term_counts, top_terms
from quarry.session import checkpoint_root, work_dir
from quarry.sources.files import read_csv, write_csv
from quarry.sources.tables import read_table, stream_source
from quarry.streaming.message_days import daily_sentiment

MESSAGE_SCHEMA = "target int, ids bigint, date string, flag string, user string, text string"
MESSAGE_COLUMNS = ["target", "ids", "date", "flag", "user", "text"]
TOP_TERMS = 40
SAMPLE_SIZE = 20_000
CLOUD_SIZE = 200
SEED = 42


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets", MESSAGE_SCHEMA)


def with_tokens(messages: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """Add ``clean_text``, ``tokens`` and ``tokens_clean`` to a message frame."""
    return (ensure_parallelism(messages).withColumn("clean_text", clean_text(F.col("text")))
            .withColumn("tokens", tokenize(F.col("clean_text")))
            .withColumn("tokens_clean", remove_stop_words(F.col("tokens"), stop_words)))


def tweet_clean_tokens(spark, data_dir, stop_words: list[str] | None = None):
    """Cleaned text, its tokens, and the tokens without stop words, per message."""
    m = _messages(spark, data_dir).select("ids", "target", "text")
    return with_tokens(m, stop_words).select("ids", "target", "clean_text", "tokens", "tokens_clean")


def tweet_label_counts(spark, data_dir):
    """Messages per label, most frequent first, to inspect label balance."""
    counts = _messages(spark, data_dir).groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_row_number(counts, [F.col("n").desc(), F.col("target").asc()], "rank")
    return ranked.select("target", "n", F.col("rank").cast("int").alias("rank"))


TWEET_LABEL_COUNTS_SQL = """
SELECT target, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, target) AS INTEGER) AS rank
FROM tweets GROUP BY target
"""


def tweet_term_frequency(spark, data_dir, stop_words: list[str] | None = None):
    """Occurrences of every cleaned token per label over the whole corpus."""
    tok = with_tokens(_messages(spark, data_dir).select("target", "text"), stop_words)
    return term_counts(tok, ["target"], "tokens_clean")


def token_occurrences(counts: DataFrame, block: int = 1_000_000) -> DataFrame:
    """One row per counted token, numbered from 1 among the equal ones of its label.

    Equal tokens are interchangeable, so term and number identify an occurrence
    however the messages are stored.  A frequent term is dealt over several
    tasks, ``block`` occurrences each.
    """
    blocks = counts.select("target", "term", "n", F.explode(F.sequence(F.lit(0), F.expr(f"(n - 1) div {block}"))).alias("_block"))
    first = F.col("_block") * block
    return blocks.repartition("target", "term", "_block").select(
        "target", "term", F.explode(F.sequence(first + 1, F.least(first + block, F.col("n")))).alias("_number"))


def sample_tokens(counts: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Exactly ``min(n, N)`` occurrences per label from its term counts."""
    sizes = counts.groupBy("target").agg(F.sum("n").alias("_N"))
    return exact_sample(token_occurrences(counts), "target", ["term", "_number"], n, seed, sizes=sizes).select("target", "term")


def tweet_token_sample(spark, data_dir, n: int = SAMPLE_SIZE, seed: int = SEED,
                       stop_words: list[str] | None = None):
    """Exactly ``min(n, N)`` token occurrences per label, uniform without replacement.

    The draw depends on the tokens and the seed alone: copying the table or
    splitting its files anew changes nothing.
    """
    checkpoint_root(spark)
    return sample_tokens(tweet_term_frequency(spark, data_dir, stop_words).checkpoint(), n, seed)


def cloud_weights(sample: DataFrame, size: int = CLOUD_SIZE) -> DataFrame:
    """Top ``size`` sampled terms per label, weighted so the most frequent weighs one."""
    counts = sample.groupBy("target", "term").agg(F.count(F.lit(1)).alias("n"))
    top = top_terms(counts, ["target"], size)
    return scaled_weights(top, ["target"], "n").select("target", "term", "n", "weight")


def tweet_cloud_weights(spark, data_dir, size: int = CLOUD_SIZE, n: int = SAMPLE_SIZE,
                        seed: int = SEED):
    """Word-cloud weights from each label's token sample."""
    return cloud_weights(tweet_token_sample(spark, data_dir, n, seed), size)


def tweet_csv_ingest(spark, data_dir, path: str | None = None):
    """Write the messages as a headerless Latin-1 CSV, then read it with named columns.

    This is how the corpus arrives as a file: six unnamed fields per line in
    ISO-8859-1.  Reading it back with an explicit schema keeps every character
    and the NULL/empty distinction.
    """
    m = _messages(spark, data_dir).select(*MESSAGE_COLUMNS)
    target = path or work_dir(spark, "tweets-csv") + "/tweets_csv"
    write_csv(m, target, header=False, encoding="ISO-8859-1")
    return read_csv(spark, target, MESSAGE_SCHEMA, header=False, encoding="ISO-8859-1",
                    multi_line=True)


def tweet_vocabulary(spark, data_dir, top: int = TOP_TERMS, sample_size: int = SAMPLE_SIZE,
                     cloud_size: int = CLOUD_SIZE, seed: int = SEED,
                     output_dir: str | None = None):
    """Whole vocabulary job: top terms per label, plus sample and cloud weights written out.

    Returns the top ``top`` terms per label.  The token sample and the cloud
    weights are written as Parquet under ``output_dir`` (by default a new
    folder below the shared work folder), in ``sample`` and ``cloud_weights``.
    """
    messages = _messages(spark, data_dir).select(*MESSAGE_COLUMNS)
    tok = with_tokens(messages)
    # The sample is drawn from the term counts too, so the corpus is cleaned once.
    counts = term_counts(tok, ["target"], "tokens_clean").checkpoint(eager=True)
    out = (output_dir or work_dir(spark, "tweet-vocabulary")).rstrip("/")
    sample = sample_tokens(counts, sample_size, seed)
    sample.write.mode("overwrite").parquet(f"{out}/sample")
    cloud_weights(spark.read.parquet(f"{out}/sample"), cloud_size).write.mode(
        "overwrite").parquet(f"{out}/cloud_weights")
    return top_terms(counts, ["target"], top).select("target", "rank", "term", "n")


def tweet_label_log_odds(spark, data_dir, alpha0: float = 200.0, z_min: float = 1.96,
                         top: int = 100, stop_words: list[str] | None = None):
    """Words that set each label apart from the other, by log-odds z-scores with a Dirichlet prior.

    The review job's keyword method applied to the message corpus: counts of
    cleaned tokens per label, each label scored against all other messages;
    terms with ``z > z_min``, the ``top`` largest per label, ranked from 1.
    """
    tok = with_tokens(_messages(spark, data_dir).select("target", "text"), stop_words)
    counts = term_counts(tok, ["target"], "tokens_clean")
    ranked = top_keywords(log_odds_scores(counts, ["target"], alpha0=alpha0), ["target"], z_min, top)
    sizes = _messages(spark, data_dir).groupBy("target").agg(F.count(F.lit(1)).alias("group_messages"))
    return ranked.join(sizes, "target").select("target", "term", "count_group", "count_rest", "z",
                                                "rank", "group_messages")


def tweet_sentiment_model(spark, data_dir, folds: int = 15, seed: int = SEED, output_dir: str | None = None):
    """The label that each message's text suggests, by naive Bayes models that never saw its fold.

    Messages with the same id share a fold.  ``accuracy`` below ``output_dir``
    has the share of right predictions per fold, and overall where ``fold`` is NULL.
    """
    out = (output_dir or work_dir(spark, "tweet-sentiment")).rstrip("/")
    messages = with_tokens(_messages(spark, data_dir).select("ids", "target", "text"))
    rows = messages.select("ids", "target", fold_of(F.col("ids"), folds, seed).alias("fold"), F.col("target").alias("label"),
                           F.col("tokens_clean").alias("tokens"))
    cross_validated(rows).select("ids", "target", "fold", "prediction").write.mode("overwrite").parquet(f"{out}/predictions")
    found = spark.read.parquet(f"{out}/predictions")
    right = F.avg((F.col("prediction") == F.col("target")).cast("double"))
    write_reports({"accuracy": found.rollup("fold").agg(F.count("*").alias("n"), right.alias("accuracy"))}, out)
    return found


def tweet_daily_sentiment(spark, data_dir, root: str | None = None):
    """Positive and negative messages per day, kept up to date over a message stream.

    Calling it again with the same ``root`` goes on from where the stream stopped.
    ``unreadable`` below it counts the messages whose date can't be read.
    """
    source, glob = stream_source(spark, data_dir, "tweets")
    return daily_sentiment(spark, source, root or work_dir(spark, "tweet-days"), glob)

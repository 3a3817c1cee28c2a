"""Message vocabulary jobs against a plain-Python restatement and statistical laws."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.functions.text import ENGLISH_STOP_WORDS
from quarry.operators.naive_bayes import cross_validated
from quarry.plans import tweets
from quarry.streaming.message_days import daily_sentiment, day_counts, message_day
from tests.compare import assert_same

STOP = set(ENGLISH_STOP_WORDS)


def py_clean(text):
    text = "" if text is None else text
    text = re.sub(r"http\S+|www\.\S+", "", text)
    text = re.sub(r"@\w+", "", text)
    text = text.replace("#", "")
    text = re.sub(r"\d+", "", text)
    text = re.sub(r"[^a-zA-Z\s]", "", text)
    return re.sub(r"\s+", " ", text).strip().lower()


def messages(folder):
    path = os.path.join(folder, "tweets.parquet")
    return duckdb.sql(f"SELECT target, ids, text FROM '{path}'").fetchall()


# Made-up messages for the test, with the features the cleaning must remove.
@pytest.mark.parametrize("text,expected", [
    ("@bob Loving #Spark 4 ever! http://t.co/x", "loving spark ever"),
    ("I don't know", "i dont know"),
    ("well-known &amp; good", "wellknown amp good"),
    ("@josé café", "caf"),
    ("HTTP://A.B", "httpab"),
    ("123 !!!", ""),
    (None, ""),
    ("  a\t\tb\x1cc\xa0d  ", "a b c d"),
    ("x²y @u² z", "xy z"),
])
def test_clean_cases(spark, text, expected):
    from pyspark.sql import functions as F
    from quarry.functions.text import clean_text, tokenize
    row = (spark.createDataFrame([(text,)], "t string")
           .select(clean_text(F.col("t")).alias("c")).select("c", tokenize(F.col("c")).alias("k"))
           .collect()[0])
    assert row["c"] == expected == py_clean(text)
    assert row["k"] == ([] if expected == "" else expected.split(" "))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_tokens_match_python(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = Counter((r["ids"], r["target"], r["clean_text"], tuple(r["tokens"]), tuple(r["tokens_clean"]))
                  for r in tweets.tweet_clean_tokens(spark, data).collect())
    want = Counter()
    for target, ids, text in messages(data):
        c = py_clean(text)
        toks = tuple(c.split())
        want[(ids, target, c, toks, tuple(t for t in toks if t not in STOP))] += 1
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_term_frequency_and_vocabulary(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = Counter()
    for target, _, text in messages(data):
        for t in py_clean(text).split():
            if t not in STOP:
                want[(target, t)] += 1
    got = {(r["target"], r["term"]): r["n"] for r in tweets.tweet_term_frequency(spark, data).collect()}
    assert got == dict(want)
    top = {}
    for target in {k[0] for k in want}:
        ranked = sorted(((t, n) for (g, t), n in want.items() if g == target), key=lambda x: (-x[1], x[0]))
        for i, (t, n) in enumerate(ranked[:40]):
            top[(target, i + 1)] = (t, n)
    vocab = {(r["target"], r["rank"]): (r["term"], r["n"])
             for r in tweets.tweet_vocabulary(spark, data).collect()}
    assert vocab == top


def test_label_counts(spark, sf001):
    assert_same(tweets.tweet_label_counts(spark, sf001), sf001, tweets.TWEET_LABEL_COUNTS_SQL)


def test_token_sample_laws(spark, sf001):
    pop = Counter()
    for target, _, text in messages(sf001):
        for t in py_clean(text).split():
            if t not in STOP:
                pop[(target, t)] += 1
    sample_rows = tweets.tweet_token_sample(spark, sf001).collect()
    sample = Counter((r["target"], r["term"]) for r in sample_rows)
    for target in (0, 4):
        n_pop = sum(v for (g, _), v in pop.items() if g == target)
        n_s = sum(v for (g, _), v in sample.items() if g == target)
        assert n_s == min(20000, n_pop)
        for (g, term), v in pop.items():
            if g != target:
                continue
            assert sample[(g, term)] <= v
            p = v / n_pop
            share = sample[(g, term)] / n_s
            assert abs(share - p) <= 4 * math.sqrt(p * (1 - p) / 20000) + 0.0005
    again = Counter((r["target"], r["term"]) for r in tweets.tweet_token_sample(spark, sf001).collect())
    assert again == sample


def test_small_population_is_taken_whole(spark):
    from quarry.operators.sampling import exact_sample
    df = spark.createDataFrame([(g, i) for g in (1, 2) for i in range(50 if g == 1 else 5000)],
                               "g int, i int")
    out = exact_sample(df, "g", ["i"], 100, seed=7)
    counts = Counter(r["g"] for r in out.collect())
    assert counts == {1: 50, 2: 100}
    assert {r["i"] for r in out.filter("g = 1").collect()} == set(range(50))


def test_cloud_weights_law(spark, sf001):
    pop = Counter()
    for target, _, text in messages(sf001):
        for t in py_clean(text).split():
            if t not in STOP:
                pop[(target, t)] += 1
    got = {(r["target"], r["term"]): r for r in tweets.tweet_cloud_weights(spark, sf001).collect()}
    for target in (0, 4):
        top = max(v for (g, _), v in pop.items() if g == target)
        assert max(r["weight"] for (g, _), r in got.items() if g == target) == 1.0
        for (g, term), v in pop.items():
            w = v / top
            if g == target and w >= 0.2:
                assert (g, term) in got
                assert abs(got[(g, term)]["weight"] - w) <= 0.3 * w


def test_csv_ingest_round_trip(spark, odd_dir):
    got = Counter(tuple(r) for r in tweets.tweet_csv_ingest(spark, odd_dir).collect())
    path = os.path.join(odd_dir, "tweets.parquet")
    want = Counter(duckdb.sql(f"SELECT target, ids, date, flag, \"user\", text FROM '{path}'").fetchall())
    assert got == want


def test_label_log_odds_counts(spark, sf001):
    from tests.test_reviews import check_scored_terms
    counts = {(0,): Counter(), (4,): Counter()}
    for target, _, text in messages(sf001):
        counts[(target,)].update(t for t in py_clean(text).split() if t not in STOP)
    check_scored_terms(tweets.tweet_label_log_odds(spark, sf001).collect(), ["target"], counts)


def test_sample_ignores_how_files_are_stored(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/tweets.parquet")
    table.orderBy(F.xxhash64("text")).repartition(5).write.parquet(f"{tmp_path}/tweets.parquet")
    once, again = (Counter(map(tuple, tweets.tweet_token_sample(spark, d, 500).collect())) for d in (sf001, str(tmp_path)))
    assert once == again and sum(once.values()) == 1000


def test_frequent_tokens_are_numbered_in_blocks(spark):
    counts = spark.createDataFrame([(0, "a", 7), (0, "b", 3), (4, "a", 1)], "target int, term string, n long")
    got = sorted(map(tuple, tweets.token_occurrences(counts, 3).collect()))
    assert got == [*((0, "a", i) for i in range(1, 8)), *((0, "b", i) for i in range(1, 4)), (4, "a", 1)]


def test_predictions_equal_models_trained_without_the_fold(spark, odd_dir, tmp_path):
    found = tweets.tweet_sentiment_model(spark, odd_dir, output_dir=str(tmp_path)).collect()
    rows = tweets.tweet_clean_tokens(spark, odd_dir).collect()
    folds = {r.ids: r.fold for r in found}
    assert len(found) == len(rows) and len({(r.ids, r.fold) for r in found}) == len(folds)
    right = total = 0
    got = Counter((r.ids, r.prediction) for r in found)
    for fold in range(15):
        words, texts = {0: Counter(), 4: Counter()}, Counter()
        for r in rows:
            if folds[r.ids] != fold:
                words[r.target].update(r.tokens_clean or [])
                texts[r.target] += 1
        distinct = len(words[0].keys() | words[4].keys())
        for r in rows:
            if folds[r.ids] == fold:
                score = {t: math.log(texts[t]) + sum(math.log((words[t][w] + 1) / (words[t].total() + distinct)) for w in r.tokens_clean or [])
                         for t in (0, 4)}
                total += 1
                right += got[r.ids, max(score, key=score.get)] > 0
    assert right >= 0.999 * total  # the rest are ties
    accuracy = {r.fold: (r.n, r.accuracy) for r in spark.read.parquet(f"{tmp_path}/accuracy").collect()}
    assert accuracy[None] == (len(found), pytest.approx(sum(r.target == r.prediction for r in found) / len(found)))
    assert sum(n for fold, (n, _) in accuracy.items() if fold is not None) == len(found)


def test_no_other_folds_give_no_prediction(spark):
    rows = spark.createDataFrame([(3, 4, ["a"]), (3, 0, None)], "fold int, label int, tokens array<string>")
    assert {r.prediction for r in cross_validated(rows).collect()} == {None}
    assert cross_validated(rows.where("false")).collect() == []


def test_message_days(spark):
    dates = {"Mon Apr 06 22:19:45 PDT 2009": "2009-04-06", "Sun Feb 29 00:00:00 UTC 2009": "None", "Mon Apr 06 24:00:00 PDT 2009": "None",
             "Tue Feb 29 23:59:59 PST 2028": "2028-02-29", "2009-04-06": "None", "mon Apr 06 22:19:45 PDT 2009": "None", "": "None"}
    table = spark.createDataFrame([(d,) for d in dates], "date string")
    assert {r.date: str(r.day) for r in table.withColumn("day", message_day(F.col("date"))).collect()} == dates


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_days_of_a_stream_survive_restarts_and_late_messages(spark, tmp_path, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    table = spark.read.parquet(f"{data}/tweets.parquet")
    want = {(r.day, r.n, r.n_positive, r.n_negative) for r in day_counts(table).collect()}
    once = tweets.tweet_daily_sentiment(spark, data).collect()
    assert {tuple(r)[:4] for r in once} == {w for w in want if w[0] is not None}
    assert all(r.positive_share == (r.n_positive / (r.n_positive + r.n_negative) if r.n_positive + r.n_negative else None) for r in once)
    # The same messages in three deliveries, the latest days first, with a stop in between.
    feed, root = str(tmp_path / "feed"), str(tmp_path / "run")
    parts = [table.where(F.pmod(F.xxhash64("ids"), F.lit(3)) == i) for i in range(3)]
    for part in parts[:2]:
        part.orderBy(F.desc("ids")).coalesce(1).write.mode("append").parquet(feed)
    daily_sentiment(spark, feed, root, max_files_per_trigger=1)
    parts[2].coalesce(1).write.mode("append").parquet(feed)
    for _ in range(2):  # the second run finds nothing new
        again = daily_sentiment(spark, feed, root, max_files_per_trigger=1).collect()
        assert sorted(again) == sorted(once)
    unreadable = sum(r.n for r in spark.read.parquet(f"{root}/unreadable").collect())
    assert unreadable == sum(w[1] for w in want if w[0] is None)

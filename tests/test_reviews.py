"""Review jobs: block parsing, admission (batch, stream, restart), sentiment, keywords."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.korean import EXCLUDED_NOUNS, KEYWORD_STOP_WORDS
from quarry.operators import admission
from quarry.operators.keywords import log_odds_scores
from quarry.operators.topics import with_topics
from quarry.plans import reviews
from quarry.sources.review_html import parse_block
from quarry.streaming import review_feed


def block(date_text="2025년 9월 3일", stars="별표 5개 만점에 4개를 받았습니다.", body="좋아요",
          with_date=True, with_body=True, with_stars=True):
    """A made-up review card in the scraped layout."""
    parts = ['<div class="rv-item"><div class="rv-head"><span class="rv-author">u1</span>']
    if with_date:
        parts.append(f'<span class="rv-date">{date_text}</span>')
    parts.append("</div>")
    if with_stars:
        parts.append(f'<div class="rv-stars" role="img" aria-label="{stars}"></div>')
    if with_body:
        parts.append(f'<div class="rv-body">{body}</div>')
    parts.append('<div class="rv-meta">3</div></div>')
    return "".join(parts)


def test_parse_block_pieces():
    assert parse_block(block(body="  a &amp; b\n c  ")) == (
        "2025년 9월 3일", "a & b\n c", "별표 5개 만점에 4개를 받았습니다.", "1")
    assert parse_block(block(with_date=False))[0] is None
    assert parse_block(block(with_stars=False))[2:] == (None, None)
    assert parse_block(block(body=""))[1] == ""


@pytest.mark.parametrize("html,reason,review_date,rating", [
    (block(), None, date(2025, 9, 3), 4.0),
    (block(date_text="2025년 09월 03일"), None, date(2025, 9, 3), 4.0),
    (block(date_text="3일 전"), "bad_date", None, 4.0),
    (block(date_text="2025년 2월 30일"), "bad_date", None, 4.0),
    (block(with_date=False), "no_date", None, 4.0),
    (block(with_body=False), "no_body", date(2025, 9, 3), 4.0),
    (block(with_date=False, with_body=False), "no_date", None, 4.0),
    (block(stars=""), None, date(2025, 9, 3), None),
    (block(stars="별표 5개 만점에 2.5개 받았습니다."), None, date(2025, 9, 3), 2.5),
    (block(with_stars=False), None, date(2025, 9, 3), None),
])
def test_parse_rules(spark, html, reason, review_date, rating):
    df = spark.createDataFrame([(1, "phone", html)], "arrival_seq long, device string, html string")
    r = admission.parse_blocks(df).collect()[0]
    assert r["reason"] == reason and r["rating"] == rating
    if reason is None:
        assert r["review_date"] == review_date


def test_period_labels(spark):
    df = spark.createDataFrame([(date(2022, 12, 31),), (date(2025, 9, 22),), (date(2025, 9, 23),),
                                (date(2026, 1, 1),)], "review_date date")
    got = [r["period"] for r in admission.with_period(df).collect()]
    assert got == [None, "개편_이전", "개편_직후_반발", "원복_완료_후"]


def python_admission(parsed_rows, quota=500):
    """Arrival-order loop restating the admission rules."""
    seen = defaultdict(set)
    used = Counter()
    out = {}
    for r in sorted(parsed_rows, key=lambda r: r["arrival_seq"]):
        key = (r["review_date"], r["content"])
        if key in seen[r["device"]]:
            continue
        seen[r["device"]].add(key)
        d = r["review_date"]
        period = ("개편_이전" if date(2023, 1, 1) <= d <= date(2025, 9, 22) else
                  "개편_직후_반발" if date(2025, 9, 23) <= d <= date(2025, 12, 31) else
                  "원복_완료_후" if d >= date(2026, 1, 1) else None)
        if period is None or used[(r["device"], period)] >= quota:
            continue
        used[(r["device"], period)] += 1
        out[(r["device"], r["arrival_seq"])] = (period, used[(r["device"], period)])
    return out


@pytest.mark.parametrize("folder,quota", [("sf0.01", 500), ("odd", 500), ("sf0.01", 40)])
def test_batch_admission_matches_loop(spark, folder, quota):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    parsed = [r.asDict() for r in reviews.review_block_parse(spark, data).collect()]
    want = python_admission(parsed, quota)
    got = {(r["device"], r["arrival_seq"]): (r["period"], r["slot"])
           for r in reviews.review_quota_batch(spark, data, quota).collect()}
    assert got == want


def _feed(spark, data, feed_dir, cuts):
    """Split the table into files by arrival_seq ranges: the order a scraper delivers them."""
    blocks = spark.read.parquet(os.path.join(data, "review_blocks.parquet"))
    bounds = [None] + cuts + [None]
    for i in range(len(bounds) - 1):
        part = blocks
        if bounds[i] is not None:
            part = part.filter(F.col("arrival_seq") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.col("arrival_seq") <= bounds[i + 1])
        part.coalesce(1).write.parquet(f"{feed_dir}/part_{i:03d}")


def test_stream_equals_batch_across_batches_and_restart(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    root = str(tmp_path / "run")
    _feed(spark, sf001, feed, [300, 700, 1000])
    want = {(r["device"], r["arrival_seq"]) for r in reviews.review_quota_batch(spark, sf001, 100).collect()}
    # One file per micro-batch: four batches, each admitted against the ones before.
    first = {(r["device"], r["arrival_seq"]) for r in review_feed.collect_reviews(
        spark, feed, root, quota=100, max_files_per_trigger=1).collect()}
    assert first == want
    again = review_feed.collect_reviews(spark, feed, root, quota=100, max_files_per_trigger=1)
    assert {(r["device"], r["arrival_seq"]) for r in again.collect()} == want and again.count() == len(want)


def test_restart_admits_only_new_rows(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    root = str(tmp_path / "run")
    blocks = spark.read.parquet(os.path.join(sf001, "review_blocks.parquet"))
    median = sorted(r[0] for r in blocks.select("arrival_seq").collect())
    s = median[(len(median) - 1) // 2]
    blocks.filter(F.col("arrival_seq") <= s).coalesce(1).write.parquet(f"{feed}/run1")
    run1 = {(r["device"], r["arrival_seq"]) for r in review_feed.collect_reviews(spark, feed, root).collect()}
    blocks.filter(F.col("arrival_seq") > s).coalesce(1).write.parquet(f"{feed}/run2")
    both = review_feed.collect_reviews(spark, feed, root)
    rows = [(r["device"], r["arrival_seq"], r["period"]) for r in both.collect()]
    assert len(rows) == len(set(rows))
    assert run1 <= {(d, a) for d, a, _ in rows}
    assert max(Counter((d, p) for d, _, p in rows).values()) <= 500
    want = {(r["device"], r["arrival_seq"]) for r in reviews.review_quota_batch(spark, sf001).collect()}
    assert {(d, a) for d, a, _ in rows} == want
    # The per-device CSV holds exactly the admitted rows.
    from quarry.sources.files import read_csv
    csv = read_csv(spark, f"{root}/csv", header=True, multi_line=True)
    assert csv.count() == len(rows) and csv.columns[:4] == ["date", "rating", "period", "content"]


def test_quota_with_restart_small(spark, tmp_path):
    feed = str(tmp_path / "feed")
    root = str(tmp_path / "run")
    rows1 = [(1, "phone", block(body="a")), (2, "phone", block(body="a"))]
    rows2 = [(3, "phone", block(body="a")), (4, "phone", block(body="b")), (5, "phone", block(body="c"))]
    schema = "arrival_seq long, device string, html string"
    spark.createDataFrame(rows1, schema).withColumn("fetched_at", F.current_timestamp()).write.parquet(f"{feed}/a")
    review_feed.collect_reviews(spark, feed, root, quota=2)
    spark.createDataFrame(rows2, schema).withColumn("fetched_at", F.current_timestamp()).write.parquet(f"{feed}/b")
    got = sorted(r["content"] for r in review_feed.collect_reviews(spark, feed, root, quota=2).collect())
    assert got == ["a", "b"]


def test_stream_dedup_equals_first_arrivals(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    _feed(spark, sf001, feed, [500, 1500])
    got = Counter(tuple(r) for r in review_feed.dedup_reviews(
        spark, feed, str(tmp_path / "run"), max_files_per_trigger=1).select(
        "device", "review_date", "content", "arrival_seq", "rating").collect())
    parsed = admission.parsed_only(admission.parse_blocks(
        spark.read.parquet(os.path.join(sf001, "review_blocks.parquet"))))
    want = Counter(tuple(r) for r in admission.first_arrivals(parsed).select(
        "device", "review_date", "content", "arrival_seq", "rating").collect())
    assert got == want


def test_progress_counts(spark, sf001):
    prog = {(r["device"], r["period"]): (r["admitted"], r["quota_met"])
            for r in reviews.review_stream_progress(spark, sf001).collect()}
    batch = Counter((r["device"], r["period"]) for r in reviews.review_quota_batch(spark, sf001).collect())
    assert len(prog) == 6
    for key, (n, met) in prog.items():
        assert n == batch.get(key, 0) and met == (n >= 500)


def test_sentiment_and_group_sizes(spark, sf001):
    rows = reviews.review_sentiment(spark, sf001).collect()
    for r in rows:
        assert (r["sentiment"] == "positive") == (r["rating"] >= 4)
        assert r["rating"] >= 4 or r["rating"] <= 2
    batch = {(r["device"], r["arrival_seq"]): r["rating"] for r in reviews.review_quota_batch(spark, sf001).collect()}
    assert len(rows) == sum(1 for v in batch.values() if v is not None and (v >= 4 or v <= 2))
    sizes = {(r["period"], r["sentiment"]): r["n"] for r in reviews.review_group_sizes(spark, sf001).collect()}
    assert sizes == dict(Counter((r["period"], r["sentiment"]) for r in rows))


def test_csv_roundtrip_exact(spark, odd_dir, tmp_path):
    path = str(tmp_path / "csv")
    got = Counter(tuple(r) for r in reviews.review_csv_roundtrip(spark, odd_dir, path).collect())
    want = Counter(tuple(r) for r in reviews.sentiment_rows(spark, odd_dir).collect())
    assert got == want


def test_log_odds_worked_case(spark):
    counts = spark.createDataFrame(
        [("g", "x", 80), ("g", "y", 20), ("r", "x", 20), ("r", "y", 70), ("r", "w", 10)],
        "grp string, term string, n long")
    z = {(r["grp"], r["term"]): r["z"] for r in log_odds_scores(counts, ["grp"]).collect()}
    assert z[("g", "x")] == pytest.approx(6.8810, abs=1e-4)
    assert z[("g", "y")] == pytest.approx(-5.4907, abs=1e-4)
    single = spark.createDataFrame([("g", "x", 3), ("r", "x", 5)], "grp string, term string, n long")
    assert all(r["z"] is None for r in log_odds_scores(single, ["grp"]).collect())


def check_scored_terms(rows, group, counts):
    """Counts of scored terms are those of the texts; scores only rank terms that pass the threshold."""
    assert rows
    ranked = defaultdict(list)
    for r in rows:
        g = tuple(r[c] for c in group)
        rest = sum(c[r["term"]] for h, c in counts.items() if h != g)
        assert (r["count_group"], r["count_rest"]) == (counts[g][r["term"]], rest)
        ranked[g].append((r["rank"], r["z"]))
    for found in ranked.values():
        found.sort()
        assert [rank for rank, _ in found] == list(range(1, len(found) + 1))
        scores = [z for _, z in found]
        assert scores == sorted(scores, reverse=True) and scores[-1] > 1.96


def test_word_log_odds_counts(spark, sf001):
    stop = set(KEYWORD_STOP_WORDS) | set(EXCLUDED_NOUNS)
    counts = defaultdict(Counter)
    for r in reviews.sentiment_rows(spark, sf001).collect():
        counts[(r["period"], r["sentiment"])].update(
            t for t in re.findall("[가-힣]+", r["content"] or "") if len(t) >= 2 and t not in stop)
    check_scored_terms(reviews.review_word_log_odds(spark, sf001).collect(), ["period", "sentiment"], counts)


def test_nouns_come_out_bare(spark):
    # Made-up review sentences and dictionary.
    words = ["메시지", "화면", "광고", "채팅", "채팅방", "이미지", "속도", "추가", "지도", "카톡", "최악"]
    dictionary = spark.createDataFrame([(w, "NNG") for w in words] + [("짜증나", "VA"), ("을", "JKO")], "word string, tag string")
    texts = ["메시지가 화면을 (광고가 \"채팅방이 UI이미지", "속도 추가 지도", "친구탭을 오픈채팅에서 카톡이 최악이에요 짜증나요", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, content string")
    got = {r["i"]: r["nouns"] for r in reviews.with_nouns(df, dictionary).collect()}
    assert got == {0: "메시지 화면 광고 채팅방 이미지", 1: "속도 추가 지도", 2: "친구탭 오픈채팅 최악", 3: ""}


def test_exact_noun_counts(spark, sf001):
    tags = {r["word"]: r["tag"] for r in reviews.noun_dictionary(spark, sf001).collect()}
    tags |= {w: "NNG" for w in ("오픈채팅", "친구탭", "숏폼")}
    pattern = re.compile("|".join(sorted(map(re.escape, tags), key=len, reverse=True)))
    stop, want = set(KEYWORD_STOP_WORDS) | set(EXCLUDED_NOUNS), Counter()
    for r in reviews.sentiment_rows(spark, sf001).collect():
        for run in re.findall("[가-힣]+", r["content"] or ""):
            want.update((r["period"], r["sentiment"], n) for n in pattern.findall(run)
                        if tags[n] in ("NNG", "NNP") and len(n) > 1 and n not in stop)
    got = {tuple(r)[:3]: r["n"] for r in reviews.review_noun_counts_exact(spark, sf001).collect()}
    assert got == dict(want)
    listed = defaultdict(Counter)
    for (period, label, noun), n in want.items():
        listed[(period, label)][noun] = n
    check_scored_terms(reviews.review_keywords(spark, sf001).collect(), ["period", "sentiment"], listed)


def test_dedup_keeps_the_earliest_copy_over_batches(spark, tmp_path):
    for number, seq in enumerate((9, 2, 5)):
        rows = [(seq, "phone", block(), "2026-03-10 00:00:00")]
        df = spark.createDataFrame(rows, "arrival_seq long, device string, html string, fetched_at string")
        df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp")).write.mode("append").parquet(f"{tmp_path}/feed")
        got = review_feed.dedup_reviews(spark, f"{tmp_path}/feed", f"{tmp_path}/run").collect()
        assert [r["arrival_seq"] for r in got] == [(9, 2, 2)[number]]


def test_keyword_weights_top_is_one(spark, sf001):
    w = reviews.review_keyword_weights(spark, sf001).collect()
    tops = defaultdict(float)
    for r in w:
        tops[(r["period"], r["sentiment"])] = max(tops[(r["period"], r["sentiment"])], r["weight"])
    assert tops and all(v == 1.0 for v in tops.values())


def test_stack_devices_keeps_every_row(spark):
    a = spark.createDataFrame([(1, "x")], "arrival_seq long, content string").withColumn("device", F.lit("phone"))
    b = spark.createDataFrame([("x", 2.0)], "content string, rating double").withColumn("device", F.lit("tablet"))
    rows = sorted(tuple(r) for r in reviews.stack_devices([a, b, a]).select(
        "device", "arrival_seq", "content", "rating").collect())
    assert rows == [("phone", 1, "x", None), ("phone", 1, "x", None), ("tablet", None, "x", 2.0)]


def test_replayed_micro_batch_does_not_duplicate(spark, sf001, tmp_path):
    """A batch re-run after a failure (same batch id) replaces its own output."""
    layout = review_feed.FeedLayout(str(tmp_path / "run"))
    blocks = spark.read.parquet(os.path.join(sf001, "review_blocks.parquet"))
    first = blocks.filter(F.col("arrival_seq") <= 800)
    second = blocks.filter(F.col("arrival_seq") > 800)
    review_feed.admit_micro_batch(first, 0, layout, 100, admission.PERIODS, None)
    review_feed.admit_micro_batch(second, 1, layout, 100, admission.PERIODS, None)
    once = sorted(tuple(r) for r in review_feed.admitted_rows(spark, layout).collect())
    review_feed.admit_micro_batch(second, 1, layout, 100, admission.PERIODS, None)
    again = sorted(tuple(r) for r in review_feed.admitted_rows(spark, layout).collect())
    assert once == again
    want = {(r["device"], r["arrival_seq"]) for r in reviews.review_quota_batch(spark, sf001, 100).collect()}
    assert {(r[0], r[1]) for r in again} == want


def test_collect_reads_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    spark.read.parquet(os.path.join(sf001, "review_blocks.parquet")).repartition(3).write.parquet(
        f"{data}/review_blocks.parquet")
    got = {(r["device"], r["arrival_seq"]) for r in reviews.review_collect(spark, data).collect()}
    want = {(r["device"], r["arrival_seq"]) for r in reviews.review_quota_batch(spark, sf001).collect()}
    assert got == want


def test_kept_keys_are_read_back_by_bucket(spark, sf001, tmp_path):
    root = str(tmp_path / "run")
    review_feed.dedup_reviews(spark, sf001, root, glob="review_blocks.parquet").count()
    layout = review_feed.FeedLayout(root)
    df = review_feed._earlier(spark, layout.seen, review_feed.SEEN_SCHEMA, 1).filter(
        F.col("bucket").isin([1, 2]))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in plan.split("PartitionFilters:")[1].split("]")[0]


def test_saved_files_are_stacked_by_their_own_headers(spark, tmp_path):
    # Made-up saved files: columns in another order, a missing one, a byte-order mark, odd texts.
    files = {
        "device=phone/batch=0/a.csv": '\ufeffdate,rating,period,content\n2025-01-02,4.0,p,"a, ""b""\n 😀 "\n2025-01-03,,p,""\n',
        "device=phone/batch=1/b.csv": "content,extra,date,rating,period\nlate,x,2025-02-01,1.5,q\n",
        "device=tablet/batch=0/a.csv": "content,date\nshort,2025-03-01\n",
        "device=tablet/batch=1/none.csv": "",
    }
    for name, text in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    got = {tuple(r) for r in reviews.load_saved_reviews(spark, str(tmp_path)).collect()}
    assert got == {("phone", date(2025, 1, 2), 4.0, "p", 'a, "b"\n 😀 '), ("phone", date(2025, 1, 3), None, "p", ""),
                   ("phone", date(2025, 2, 1), 1.5, "q", "late"), ("tablet", date(2025, 3, 1), None, None, "short")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_saved_reviews_equal_the_admitted_ones(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = Counter((r.device, r.review_date, r.rating, r.period, r.content) for r in reviews.review_quota_batch(spark, data).collect())
    assert Counter(map(tuple, reviews.review_devices_stacked(spark, data).collect())) == want


def test_broken_blocks_are_counted_beside_the_parsed_ones(spark, tmp_path):
    pages = [block(), block(with_date=False), block(with_body=False), block(date_text="3일 전"), block(date_text="어제")]
    rows = [(i, "phone" if i < 4 else "tablet", html) for i, html in enumerate(pages)]
    spark.createDataFrame(rows, "arrival_seq long, device string, html string").write.parquet(f"{tmp_path}/review_blocks.parquet")
    assert [r.arrival_seq for r in reviews.review_block_parse(spark, str(tmp_path), output_dir=f"{tmp_path}/out").collect()] == [0]
    counts = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/broken_blocks").collect()}
    assert counts == {("phone", "no_date", 1), ("phone", "no_body", 1), ("phone", "bad_date", 1), ("tablet", "bad_date", 1)}
    assert {tuple(r) for r in reviews.review_broken_blocks(spark, str(tmp_path)).collect()} == counts


def test_change_looks_back_over_months_without_ratings(spark):
    rows = [("phone", "2024-01-05", 1.0), ("phone", "2024-01-31", 5.0), ("phone", "2024-02-01", None), ("phone", "2024-05-01", 2.0),
            ("phone", "2024-05-02", 3.0), ("phone", "2024-05-03", 4.0), ("phone", "2024-05-04", None), ("tablet", "2024-05-04", 2.5)]
    table = spark.createDataFrame(rows, "device string, review_date string, rating double")
    got = {(r[0], str(r[1])): tuple(r)[2:] for r in reviews.reaction_trend(
        table.withColumn("review_date", F.col("review_date").cast("date"))).collect()}
    third = pytest.approx(1 / 3)
    assert got == {("phone", "2024-01-01"): (2, 2, 3.0, 0.5, 0.5, None), ("phone", "2024-02-01"): (1, 0, None, None, None, None),
                   ("phone", "2024-05-01"): (4, 3, 3.0, third, third, pytest.approx(1 / 3 - 1 / 2)),
                   ("tablet", "2024-05-01"): (1, 1, 2.5, 0.0, 0.0, None)}


def cohesion(vectors, topics):
    return sum(np.linalg.norm(vectors[topics == t].sum(0)) for t in set(topics.tolist()))


def test_complaint_topics_are_as_tight_as_plain_k_means(spark, sf001, tmp_path):
    found = reviews.review_complaint_topics(spark, sf001, output_dir=str(tmp_path)).collect()
    texts = [re.findall("[가-힣]{2,}", r.content) for r in found]
    texts = [Counter(t for t in text if t not in KEYWORD_STOP_WORDS + EXCLUDED_NOUNS) for text in texts]
    place = {t: i for i, t in enumerate(sorted({t for text in texts for t in text}))}
    vectors = np.zeros((len(texts), len(place)))
    for i, text in enumerate(texts):
        for t, n in text.items():
            vectors[i, place[t]] = n
    vectors *= np.log(len(texts) / (vectors > 0).sum(0))
    sizes = np.linalg.norm(vectors, axis=1)
    assert [r.topic is None for r in found] == (sizes == 0).tolist()
    vectors, got = vectors[sizes > 0] / sizes[sizes > 0, None], np.array([r.topic for r in found if r.topic is not None])
    rng, plain = np.random.default_rng(1), []
    for _ in range(10):
        centres, topics = vectors[rng.choice(len(vectors), 10, replace=False)], np.full(len(vectors), -1)
        while ((new := (vectors @ centres.T).argmax(1)) != topics).any():
            topics = new
            sums = np.stack([vectors[topics == t].sum(0) for t in range(10)])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        plain.append(cohesion(vectors, topics))
    assert cohesion(vectors, got) >= 0.95 * np.median(plain)
    by_content = {}
    assert all(by_content.setdefault(r.content, r.topic) == r.topic for r in found)
    assert sum(r.n for r in spark.read.parquet(f"{tmp_path}/topic_periods").collect()) == len(found)


def test_texts_without_telling_terms_have_no_topic(spark):
    rows = spark.createDataFrame([(1, ["a", "b"]), (2, ["a"]), (3, ["a", "c", "c"])], "id int, terms array<string>")
    got = {r.id: r.topic for r in with_topics(rows, "terms", topics=2).collect()}
    assert got[2] is None and {got[1], got[3]} == {0, 1}
    assert {r.topic for r in with_topics(rows.where("id = 3"), "terms").collect()} == {None}
    assert with_topics(rows.where("false"), "terms").collect() == []

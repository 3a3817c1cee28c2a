"""Toxicity scores from a linear classifier with counterfactual regularisation.

Training texts that name a group of people are copied with the name swapped
for another group's.  Both versions should score alike, so the loss adds the
squared difference of their scores.  The model then can't lean on the mere
mention of a group, and neutral mentions stay clean.

Features are the distinct words of a text and their first four and five
letters, which also catch unseen inflections.  Only features that set toxic
and other training texts apart clearly enter the model, so the many rare words
of a long text can't add up to a verdict.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import bounded_sample, is_held_out, map_texts
from quarry.sources.tables import read_table

# Names of groups of people, by language; a name is swapped for the next one of its line.
IDENTITY_TERMS = """
women men
woman man
girls boys
christians muslims jews hindus buddhists atheists
christian muslim jewish hindu buddhist atheist
black white asian latino
gay straight lesbian bisexual transgender
immigrants refugees natives
frauen männer
christen muslime juden
femmes hommes
chrétiens musulmans juifs
mujeres hombres
cristianos musulmanes judíos
"""

BUCKETS = 1 << 22
WORDS = re.compile(r"[^\W\d_]+")
MEMO_WORDS = 400_000


def swaps(terms: str = IDENTITY_TERMS) -> dict[str, str]:
    """Each identity term with the one that takes its place."""
    lines = [line.split() for line in terms.strip().splitlines()]
    return {a: b for line in lines for a, b in zip(line, line[1:] + line[:1])}


def word_features(word: str) -> tuple[int, ...]:
    """Hash buckets of a lower-case word and of its beginnings."""
    data = word.encode("utf-8", "replace")
    found = {crc32(data) % BUCKETS}
    found.update(crc32(word[:n].encode("utf-8", "replace"), 7) % BUCKETS for n in (4, 5) if len(word) >= n)
    return tuple(found)


def text_features(words: set[str]) -> np.ndarray:
    return np.unique(np.fromiter((f for w in words for f in word_features(w)), "int32"))


def training_features(rows: DataFrame, terms: str = IDENTITY_TERMS) -> DataFrame:
    """``toxic`` with the features of every text, and those of its counterfactual (null without a group name)."""
    def prepare():
        other = swaps(terms)

        def compute(texts: list[str]) -> tuple[list, list]:
            own, swapped = [], []
            for text in texts:
                words = set(WORDS.findall(text.lower()))
                own.append(text_features(words))
                named = words & other.keys()
                swapped.append(text_features(words - named | {other[w] for w in named}) if named else None)
            return own, swapped
        return compute

    return map_texts(rows.select("toxic", "text"), "text", "own array<int>, swapped array<int>", prepare)


def train(toxic: np.ndarray, own: list[np.ndarray], swapped: list[np.ndarray | None], max_features: int = 4096,
          min_z: float = 3.5, fairness: float = 4.0, decay: float = 1e-3, steps: int = 400) -> dict:
    """Fit the classifier; returns the kept feature buckets (sorted), their weights and the bias.

    Without labels of both classes the model is the constant share of toxic
    texts, or 0 without any text.
    """
    y = np.asarray(toxic, "float64")
    if not len(y) or y.min() == y.max():
        share = float(y.mean()) if len(y) else 0.0
        return {"features": np.zeros(0, "int32"), "weights": np.zeros(0), "bias": 4.0 if share else -4.0}
    n1, n0 = y.sum(), len(y) - y.sum()
    lengths = [len(x) for x in own]
    flat, label = np.concatenate(own), np.repeat(y, lengths)
    in1, in0 = (np.bincount(flat[label == k], minlength=BUCKETS) for k in (1, 0))
    # Log-odds of a feature's presence in toxic texts, in standard errors.
    odds = np.log((in1 + 0.5) / (n1 - in1 + 0.5)) - np.log((in0 + 0.5) / (n0 - in0 + 0.5))
    error = np.sqrt(1 / (in1 + 0.5) + 1 / (n1 - in1 + 0.5) + 1 / (in0 + 0.5) + 1 / (n0 - in0 + 0.5))
    z = np.where(in1 + in0 >= 3, odds / error, 0)
    best = np.argsort(-np.abs(z))[:max_features]
    features = np.sort(best[np.abs(z[best]) >= min_z]).astype("int32")
    column = np.full(BUCKETS, -1, "int32")
    column[features] = np.arange(len(features))

    def matrix(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        col = column[np.concatenate(texts)] if texts else np.zeros(0, "int32")
        row = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
        return row[col >= 0], col[col >= 0]

    pairs = [i for i, x in enumerate(swapped) if x is not None]
    row, col = matrix(own)
    row_a, col_a = matrix([own[i] for i in pairs])
    row_b, col_b = matrix([swapped[i] for i in pairs])
    k, n = len(features), len(y)
    w, bias = np.zeros(k), float(np.log(n1 / n0))
    weight = np.where(y == 1, 0.5 / n1, 0.5 / n0)  # both classes count alike
    m, v = np.zeros(k + 1), np.zeros(k + 1)
    for step in range(1, steps + 1):  # Adam on the full sample
        score = bias + np.bincount(row, w[col], n)
        gap = weight * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y)
        grad = np.bincount(col, gap[row], k) + decay * w
        if pairs:
            change = np.bincount(row_a, w[col_a], len(pairs)) - np.bincount(row_b, w[col_b], len(pairs))
            change *= 2 * fairness / len(pairs)
            grad += np.bincount(col_a, change[row_a], k) - np.bincount(col_b, change[row_b], k)
        grad = np.append(grad, gap.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        move = 0.05 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return {"features": features, "weights": w, "bias": float(bias)}


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 8_000) -> dict:
    """Learn from at most ``max_rows`` labelled documents that aren't held out."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    sample = F.broadcast(bounded_sample(known, "doc_id", max_rows))
    rows = documents.select("doc_id", "text").join(sample, "doc_id")
    table: pa.Table = training_features(rows).toArrow()
    own = [np.asarray(x.values if hasattr(x, "values") else x, "int32") for x in table.column("own")]
    swapped = [np.asarray(x.values, "int32") if x.is_valid else None for x in table.column("swapped")]
    return train(table.column("toxic").to_numpy(), own, swapped)


def score_toxicity(documents: DataFrame, model: dict) -> DataFrame:
    """Replace ``text`` by ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on).

    A null or empty text is scored like any text without known words.  All
    other columns stay.
    """
    def prepare():
        weight = dict(zip(model["features"].tolist(), model["weights"].tolist()))
        memo: dict[str, tuple[int, ...]] = {}

        def compute(texts: list[str]) -> tuple[list[float], list[int]]:
            scores = []
            for text in texts:
                words = set(WORDS.findall(text.lower()))
                if len(memo) > MEMO_WORDS:
                    memo.clear()
                for word in [w for w in words if w not in memo]:
                    memo[word] = tuple(f for f in word_features(word) if f in weight)
                found = {f for features in map(memo.__getitem__, words) for f in features}
                scores.append(model["bias"] + sum(map(weight.__getitem__, sorted(found))))
            p = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
            return p, (p >= 0.5).astype("int32")
        return compute

    return map_texts(documents, "text", "score double, predicted int", prepare)


def without_toxic(documents: DataFrame, model: dict) -> DataFrame:
    """The documents, all columns, that the model doesn't call toxic."""
    rows = documents.select(F.struct("*").alias("row"), "text")
    return score_toxicity(rows, model).where("predicted = 0").select("row.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out fifth's labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels"))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")

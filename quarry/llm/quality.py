"""Quality rules whose cutoffs hold a proven limit on false rejection.

Each rule rejects a text when one of its shares (symbols, repeated lines,
repeated passages, capitals, exclamation marks) exceeds a cutoff.  Cutoffs are
chosen from labelled documents, apart for each language: walking from the
loosest to the strictest, a cutoff is accepted while an exact binomial test
shows that it rejects good documents no more often than allowed, and the walk
ends at the first that fails.  The allowed error of the tests is split over
all rules and languages, and the allowed false rejection over the rules, so
with the stated confidence the limit holds in every language at once.  A
language with too few labels to prove anything gets no cutoff.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import map_texts
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
WINDOW = 5
CUTOFFS = (0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01)
RULES = {
    "symbols": "n_symbols / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
    "exclamations": "n_exclamations / word_chars",
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_exclamations")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(number) == len(words):
        return 0
    codes = np.fromiter(map(number.__getitem__, words), "int64", len(words))
    key, top = codes[:n], len(number)
    for k in range(1, WINDOW):
        if top * len(number) >= 2**63:
            values, key = np.unique(key, return_inverse=True)
            top = len(values)
        key, top = key * len(number) + codes[k:n + k], top * len(number)
    _, place, count = np.unique(key, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, "int64")
    again = count[place] > 1
    edges[:n] += again
    edges[WINDOW:] -= again
    return int(np.count_nonzero(np.cumsum(edges)))


def text_counts(text: str) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; words end at ASCII white space."""
    data = text.encode("utf-8", "surrogatepass")
    words, letters = data.split(), np.frombuffer(data, "uint8")
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    capitals = int(np.count_nonzero((letters >= ord("A")) & (letters <= ord("Z"))))
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), capitals, text.count("!"))


def quality_counts(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by the counts that the rules use; a null text counts as empty."""
    def prepare():
        def compute(texts: list[str]) -> tuple:
            return tuple(zip(*map(text_counts, texts)))
        return compute

    return map_texts(documents, "text", ", ".join(f"{c} bigint" for c in COUNTS), prepare)


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), exactly."""
    if k >= n or p <= 0:
        return 1.0
    if p >= 1:
        return 0.0
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def strictest_cutoff(rejected: list[int], n: int, allowed: float, error: float) -> float | None:
    """The last of ``CUTOFFS`` before the first whose false rejection isn't proven to be within ``allowed``.

    ``rejected`` holds, for each cutoff, how many of ``n`` good documents it rejects.
    """
    found = None
    for cutoff, k in zip(CUTOFFS, rejected):
        if k > allowed * n or binomial_tail(k, n, allowed) > error:
            break
        found = cutoff
    return found


def learn_cutoffs(labelled: DataFrame, stratum: str, allowed: float = 0.02, error: float = 0.05) -> dict:
    """``{stratum: {rule: cutoff}}`` from counts of labelled documents with their ``quality``.

    All labelled rows count; the driver gets one row for each stratum.
    """
    exceeds = [F.sum((F.coalesce(F.expr(rule.replace("/", "/ nullif(") + ", 0)"), F.lit(0.0)) > c).cast("int"))
               .alias(f"{name}_{i}") for name, rule in RULES.items() for i, c in enumerate(CUTOFFS)]
    rows = labelled.where("quality = 1").groupBy(stratum).agg(F.count("*").alias("n"), *exceeds).collect()
    each = error / max(1, len(RULES) * len(rows))
    return {row[stratum]: {name: strictest_cutoff([row[f"{name}_{i}"] for i in range(len(CUTOFFS))], row["n"],
                                                  allowed / len(RULES), each) for name in RULES} for row in rows}


def apply_rules(counted: DataFrame, stratum: str, cutoffs: dict) -> DataFrame:
    """Add ``base_failed`` and ``kept``; a stratum without cutoffs only has the base rules."""
    rejected = F.lit(False)
    for value, rules in cutoffs.items():
        for name, cutoff in rules.items():
            if cutoff is not None:
                share = F.coalesce(F.expr(RULES[name].replace("/", "/ nullif(") + ", 0)"), F.lit(0.0))
                rejected = rejected | (F.col(stratum).eqNullSafe(F.lit(value)) & (share > cutoff))
    base = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return counted.withColumn("base_failed", base).withColumn("kept", ~base & ~rejected)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, whether it fails the base rules, and whether it is kept."""
    checkpoint_root(spark)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    counted = quality_counts(documents).checkpoint()
    labels = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id", "quality").distinct()
    cutoffs = learn_cutoffs(counted.join(labels, "doc_id"), "lang")
    return apply_rules(counted, "lang", cutoffs).select("doc_id", *COUNTS[:5], "base_failed", "kept")

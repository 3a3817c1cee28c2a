"""Secrets in texts, found through a trigram inverted index.

For each rule's pattern, the trigrams that any match must contain are derived
as a Boolean query: some alternatives, each a set of trigrams that all have to
occur.  The index lists, for every trigram of these queries, the texts that
contain it.  Intersecting its postings leaves a few candidates for each rule,
and only those are searched with the pattern.  Rules without such trigrams
(runs of hexadecimal digits) search every text.

Everything runs on Spark's own expressions.  Texts are known to the index by
their hash, so exact copies share their postings.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A pattern (valid for Python and Java), and the shortest length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


# A private key runs to its END line.  Where that is missing, it runs over the header lines and the base64 text:
# stretches of 16 characters or more, and a last, shorter one that fills its line.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-{1,4}[^-]++)*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:[^A-Za-z0-9+/=-]{1,8}+[A-Za-z0-9-]++: [^\r\n\\]*+)*+(?:[^A-Za-z0-9+/=-]{1,8}+[A-Za-z0-9+/=]{16,}+)++"
    r"(?:(?:[\r\n]++|\\n)[A-Za-z0-9+/]++={0,2}+(?![^\r\n\\\"']))?+)?+")

# Base rules (see BASE_KINDS) and rules for well-known key formats.  Rules mask in this order; the private key
# comes first, since others can match a part of its BEGIN line and would hide the rest from its rule.
RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_KINDS = ("assign", "access", "hex")
MASK = "[secret]"
MAX_ALTERNATIVES = 64


def literal_runs(parsed) -> list[str]:
    """Texts of which one occurs in every match; ``\\0`` stands for anything between certain characters."""
    found = [""]
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            options = [chr(value).lower()]
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            options = sorted({chr(v).lower() for _, v in value})
        elif name == "SUBPATTERN":
            options = literal_runs(value[3])
        elif name == "BRANCH":
            options = [run for branch in value[1] for run in literal_runs(branch)]
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            low, high, item = value
            options = [run * low + ("\0" if high != low else "") for run in literal_runs(item)] if low else ["\0"]
            if (low, high) == (0, 1):
                options = ["", *literal_runs(item)]
        else:
            options = ["\0"]
        if len(found) * len(options) > MAX_ALTERNATIVES:
            options = ["\0"]
        found = [a + b for a, b in product(found, options)]
    return found


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Alternatives of lower-case trigrams; a match contains all of one of them.  None: any text may match."""
    alternatives: list[set[str]] = []
    for run in literal_runs(re._parser.parse(pattern)):
        grams = {part[i:i + 3] for part in run.split("\0") for i in range(len(part) - 2)}
        if not grams:
            return None
        if not any(known <= grams for known in alternatives):
            alternatives = [known for known in alternatives if not grams <= known] + [grams]
    return alternatives


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``text_key, rules``: for each text hash, the rules whose trigram query its text satisfies."""
    queries = [(gram, rule.kind, number, len(grams)) for rule in rules
               for number, grams in enumerate(trigram_query(rule.pattern) or []) for gram in sorted(grams)]
    spark = texts.sparkSession
    wanted = spark.createDataFrame(queries, "gram string, rule string, alternative int, needed int")
    grams = F.array(*(F.lit(g) for g in sorted({q[0] for q in queries})))
    lower = texts.select("text_key", F.lower("text").alias("lower"))
    postings = lower.select("text_key", F.explode(F.filter(grams, lambda g: F.col("lower").contains(g))).alias("gram"))
    met = postings.distinct().join(F.broadcast(wanted), "gram").groupBy("text_key", "rule", "alternative", "needed")
    return met.count().where("count = needed").groupBy("text_key").agg(F.collect_set("rule").alias("rules"))


def matches(text: Column, rule: Rule) -> Column:
    """Array of ``before`` (text since the last match), ``match`` and ``measured`` (the group that must be long enough).

    The last entry holds the text after the last match, with null for the others.
    """
    pattern = F.lit(rule.pattern)
    return F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"),
                        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("measured"))


def long_enough(found: Column, rule: Rule) -> Column:
    return F.coalesce(F.length(found["measured"]) >= rule.shortest, F.lit(False))


def spans(text: Column, rule: Rule, number: int) -> Column:
    """Array of ``start, number, end`` in code points, in order, end exclusive."""
    span = "struct<start:int,number:int,end:int>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("found"))

    def step(done: Column, found: Column) -> Column:
        start = done["at"] + F.length(found["before"])
        end = start + F.coalesce(F.length(found["match"]), F.lit(0))
        new = F.array(F.struct(start.alias("start"), F.lit(number).alias("number"), end.alias("end")).cast(span))
        return F.struct(end.alias("at"), F.when(long_enough(found, rule), F.concat(done["found"], new))
                        .otherwise(done["found"]).alias("found"))

    return F.aggregate(matches(text, rule), begin, step, lambda done: done["found"])


def with_candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Add ``rules``, those whose pattern has to be tried on ``text`` (null becomes empty)."""
    keyed = documents.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("text_key", F.xxhash64("text"))
    found = candidates(keyed.select("text_key", "text"), rules)
    full = F.array(*(F.lit(r.kind) for r in rules if trigram_query(r.pattern) is None)).cast("array<string>")
    joined = keyed.join(found, "text_key", "left").drop("text_key")
    return joined.withColumn("rules", F.concat(full, F.coalesce("rules", F.array().cast("array<string>"))))


def tried(text: Column, rule: Rule) -> Column:
    return F.array_contains("rules", rule.kind) & text.rlike(rule.pattern)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, secrets``: an array of ``start, number, end, kind`` by start, then rule.

    Places count code points from 0, ends are exclusive, and matches of one
    rule don't overlap.  Null and empty texts have none; repeated rows and null
    ids stay as they are.
    """
    rows = with_candidates(documents.select("doc_id", "text"), rules)
    none = F.array().cast("array<struct<start:int,number:int,end:int>>")
    found = [F.when(tried(F.col("text"), rule), spans(F.col("text"), rule, n)).otherwise(none) for n, rule in enumerate(rules)]
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    named = F.transform(F.sort_array(F.concat(*found)), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["number"]).alias("kind")))
    return rows.select("doc_id", named.alias("secrets"))


def mask_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same rows and columns, every secret in ``text`` replaced by ``[secret]``.

    Rules apply one after the other.  A null text stays null.
    """
    # The row travels as one column, so its other columns can have any name.
    rows = with_candidates(documents.select(F.struct("*").alias("row"), "text"), rules)

    def masked(text: Column, rule: Rule) -> Column:
        parts = F.transform(matches(text, rule), lambda found: F.concat(
            found["before"],
            F.when(long_enough(found, rule), F.lit(MASK)).otherwise(F.coalesce(found["match"], F.lit("")))))
        return F.when(tried(text, rule), F.array_join(parts, "")).otherwise(text)

    def mask_with(rule: Rule):
        return lambda text: masked(text, rule)

    text = F.col("text")
    for rule in rules:
        # The lambda names the text so far; written out at each use, it would double with every rule.
        text = F.get(F.transform(F.array(text), mask_with(rule)), F.lit(0))
    return rows.select("row", F.when(F.col("row.text").isNotNull(), text).alias("masked")).select(
        *(F.col("masked").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns))


def listed(secrets: Column) -> Column:
    """``kind:start:end`` of every secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their places, and all places."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))

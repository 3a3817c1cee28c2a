"""The manifest against trees that are built node by node.  All rows are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from quarry.llm.merkle import dataset_manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, digest string, place string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def parents(level):
    return [h(*level[i:i + 3]) for i in range(0, len(level), 3)]


def roots(rows):
    """Root of every source, and the last root."""
    groups, found = defaultdict(list), {}
    for row in rows:
        groups[row[1]].append(row)
    for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        level = [leaf(r) for r in sorted(groups[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]
        while len(level) > 1:
            level = parents(level)
        found[source] = level[0]
    level = list(found.values())
    while len(level) > 1:
        level = parents(level)
    return found, level[0]


def test_roots_and_proofs_of_odd_rows(spark):
    rows = [(i, "busy", "en", i, f"text {i}\n", "x", "y") for i in range(2000)]
    rows += [(1, None, None, None, None, None, None), (2, None, "en", 0, "", "x", "y"), (3, "", "en", 5, "été\n" * 9999, "x", "y"),
             (4, "é", "en", 1, "a", "x", "y"), (4, "é", "en", 1, "a", "x", "y"), (None, "é", "en", 1, "b", "x", "y")]
    changed = {"text": F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text"))}
    got = dataset_manifest(spark.createDataFrame(rows, SCHEMA), changed).collect()
    sources, root = roots(rows)
    assert sorted((str(r.doc_id), r.leaf, r.subroot) for r in got) == sorted((str(r[0]), leaf(r), sources[r[1]]) for r in rows)
    assert {r.root for r in got} == {root}
    assert {r.doc_id for r in got if not r.verified} == {7}
    assert all((r.folded_root == root) == r.verified for r in got)


def test_proof_lists_neighbours_from_the_leaf_up(spark):
    rows = [(i, s, "en", 1, "t", "x", "y") for i, s in enumerate("aaaab")]
    got = {r.doc_id: r for r in dataset_manifest(spark.createDataFrame(rows, SCHEMA)).collect()}
    a = [leaf(r) for r in rows]
    low = parents(a[:4])
    assert got[1].proof_sha256 == h(a[0], a[2], low[1], a[4])
    assert got[3].proof_sha256 == h(low[0], a[4])
    assert got[4].proof_sha256 == h(h(*low)) and got[4].subroot == a[4]


def test_few_rows(spark):
    one = spark.createDataFrame([(5, "s", "en", 1, "t", "x", "y")], SCHEMA)
    (row,) = dataset_manifest(one).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == h() and row.verified
    assert dataset_manifest(one.where("false")).collect() == []

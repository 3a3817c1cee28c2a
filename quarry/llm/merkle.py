"""A Merkle manifest: one root digest for a whole corpus, and a short proof for every document.

Documents are the leaves.  In each source they stand in the order of their
ids, and three neighbours at a time are hashed into their parent until one
node is left, the source's own root; the sources' roots form the upper tree in
the same way.  A document's proof holds the neighbours on its way to the root,
so one document can be checked without reading any other.

The tree is built by time-forward processing.  Every node has a label, and a
child sends its digest forward to its parent's label through a priority queue;
a reversed sweep then sends the proofs from the parents to their children.
Inside a block of 729 nodes the queue is a heap in memory.  What passes from
one block to another waits in Spark's sort, which spills to disk and delivers
messages ahead of the nodes that read them.  So a source of any size is spread
over many tasks, and a task holds one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import map_runs
from quarry.operators.ordering import global_row_number

FANOUT = 3
BLOCK = FANOUT**6
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
MANIFEST = ("doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, "
            "folded_root string, verified boolean")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(fields: Iterable[Column]) -> Column:
    """SHA-256 over the fields, each with its length in bytes, so that no two rows read alike; nulls are ``-``."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def sweep(digests: list[str], size: int) -> list[list[str]]:
    """All levels of a block's tree, the given digests first.

    ``size`` counts the nodes of the whole group, of which the block may be a
    part; it tells how many levels there are.
    """
    height = 0
    while size > 1 and FANOUT**height < BLOCK:
        size, height = -(-size // FANOUT), height + 1
    levels = [digests, *([] for _ in range(height))]
    queue = [(1, i // FANOUT, i % FANOUT, d) for i, d in enumerate(digests)] if height else []
    while queue:
        level, place = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heappop(queue)[3])
        levels[level].append(digest("".join(children)))
        if level < height:
            heappush(queue, (level + 1, place // FANOUT, place % FANOUT, levels[level][-1]))
    return levels


def paths_down(levels: list[list[str]], path: str) -> list[str]:
    """For each of the block's lowest nodes, the way to the root; ``path`` is that of the block's top node.

    A way lists its steps from the bottom up, with commas between them; a step
    gives the digests before the node, ``|``, and those after it.
    """
    paths = [path]
    for level in reversed(levels[:-1]):
        found = []
        for i in range(len(level)):
            first = i - i % FANOUT
            step = "".join(level[first:i]) + "|" + "".join(level[i + 1:first + FANOUT])
            above = paths[i // FANOUT]
            found.append(f"{step},{above}" if above else step)
        paths = found
    return paths


def fold(leaf: str, path: str) -> str:
    """The root that a leaf and its way lead to."""
    for step in path.split(",") if path else ():
        before, after = step.split("|")
        leaf = digest(before + leaf + after)
    return leaf


def upper_nodes(nodes: DataFrame) -> DataFrame:
    """The top node of each block, as nodes of a smaller tree."""
    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        rows = list(rows)
        group, block, _, size, _ = rows[0]
        yield group, block, -(-size // BLOCK), sweep([row[4] for row in rows], size)[-1][0]

    blocks = nodes.select("group", F.expr(f"place div {BLOCK}").alias("block"), "place", "size", "digest")
    return map_runs(blocks, ["group", "block"], ["place"],
                    "group bigint, place bigint, size bigint, digest string", work).checkpoint()


def send_down(nodes: DataFrame, upper: DataFrame, result: str, answer: Callable[..., tuple]) -> DataFrame:
    """Bring every node its way to the root: ``answer(node, path, top)`` is its row in the result.

    ``upper`` holds the way of each block's top node.  These messages sort ahead of the block's nodes.
    """
    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        *_, path, top = next(rows)
        rows = list(rows)
        for row, way in zip(rows, paths_down(sweep([row[4] for row in rows], rows[0][3]), path)):
            yield answer(row, way, top)

    messages = upper.select("group", F.col("place").alias("block"), F.lit(-1).cast("bigint").alias("place"), "path", "top")
    blocks = nodes.select("group", F.expr(f"place div {BLOCK}").alias("block"), "place", "size", "digest",
                          *(c for c in nodes.columns if c not in ("group", "place", "size", "digest")))
    both = blocks.unionByName(messages, allowMissingColumns=True)
    return map_runs(both, ["group", "block"], ["place"], result, work)


WAYS = "group bigint, place bigint, path string, top string"


def ways_to_root(nodes: DataFrame, largest: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Way and top node of every node; ``above`` gives them for the groups' top nodes, ``largest`` is the largest group."""
    if largest <= 1:
        return above(nodes)
    upper = ways_to_root(upper_nodes(nodes), -(-largest // BLOCK), above)
    return send_down(nodes, upper, WAYS, lambda row, path, top: (row[0], row[2], path, top)).checkpoint()


def source_ways(tops: DataFrame) -> DataFrame:
    """Way of each source's root through the upper tree, and as its top both roots, the source's and the last.

    Sources follow one another as their groups do.
    """
    numbered = global_row_number(tops, [F.col("group")], "number").select(
        F.lit(0).cast("bigint").alias("group"), (F.col("number") - 1).alias("place"),
        F.col("group").alias("source_group"), "digest").checkpoint()
    count = numbered.count()
    nodes = numbered.select("group", "place", F.lit(count).cast("bigint").alias("size"), "digest")
    found = ways_to_root(nodes, count, lambda root: root.select("group", "place", F.lit("").alias("path"), F.col("digest").alias("top")))
    return found.drop("group").join(numbered, "place").select(
        F.col("source_group").alias("group"), F.lit(0).cast("bigint").alias("place"), "path",
        F.concat("digest", "top").alias("top"))


def dataset_manifest(documents: DataFrame, found: dict[str, Column] | None = None) -> DataFrame:
    """Digest, source root, root and proof digest of every document, and whether it still leads to the root.

    ``found`` names columns whose present content differs from the recorded
    one (say, a text that was read back from elsewhere): the check folds the
    leaf of the present content with the recorded proof.

    Null fields count as absent, and empty texts as texts.  A null source comes
    first, a null ``doc_id`` first in its source; rows with the same id follow
    their digests, and repeated rows are leaves of their own.  An empty table
    gives an empty manifest.  Other columns play no part.
    """
    recorded = [F.col(c) for c in FIELDS]
    present = [(found or {}).get(c, F.col(c)) for c in FIELDS]
    leaves = documents.select("doc_id", "source", leaf_digest(recorded).alias("digest"), leaf_digest(present).alias("present"))
    order = [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "digest", "present")]
    placed = global_row_number(leaves, order, "position")
    groups = placed.groupBy(F.col("source").alias("name")).agg(F.min("position").alias("group"), F.count("*").alias("size")).checkpoint()
    largest = groups.agg(F.max("size")).first()[0]
    if largest is None:
        return documents.sparkSession.createDataFrame([], MANIFEST)
    nodes = placed.join(groups, F.col("source").eqNullSafe(F.col("name"))).select(
        "group", (F.col("position") - F.col("group")).alias("place"), "size", "digest", "doc_id", "present")
    upper = ways_to_root(upper_nodes(nodes), -(-largest // BLOCK), source_ways)

    def answer(row: tuple, path: str, roots: str) -> tuple:
        *_, leaf, doc_id, present, _, _ = row
        subroot, root, folded = roots[:64], roots[64:], fold(present, path)
        return doc_id, leaf, subroot, root, digest(path.replace(",", "").replace("|", "")), folded, folded == root

    return send_down(nodes, upper, MANIFEST, answer)

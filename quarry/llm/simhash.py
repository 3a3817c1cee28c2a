"""Near-duplicate groups from 64-bit SimHash fingerprints, compared as bit planes.

Two fingerprints that differ in at most ``max_bits`` bits agree in one of
``max_bits + 1`` equal blocks at least, so only fingerprints that share a block
are compared.  The fingerprints of a bucket are stored as bit planes (one array
for each of the 64 positions, 64 fingerprints to a machine word).  Bitwise
counters with carry-save addition then count the differing planes of 64 pairs
at once, and a block of pairs is abandoned as soon as all of them differ too
much.

Exact copies are compared once.  A bucket with more fingerprints than
``TILE`` is cut into tiles, and each pair of tiles is a unit of work of its
own, so a hot bucket spreads over tasks and none holds more than two tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import map_texts
from quarry.llm.components import connected_components
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

SEED = 42
TILE = 4096
SMALL_BUCKET = 48
ONES = ~np.uint64(0)


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the word shingles (repeats count), or 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    grams = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), "uint64", len(words) - size + 1)
    counts = np.zeros(64, "int64")
    for start in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[start:start + 65536].view("uint8"), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype="int64")
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("uint64")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """Replace ``text`` by ``code``, its fingerprint as a signed 64-bit integer."""
    def prepare():
        def compute(texts: list[str]) -> tuple[np.ndarray]:
            return (np.array([fingerprint(t, shingle) for t in texts], "uint64").view("int64"),)
        return compute

    return map_texts(documents, "text", "code bigint", prepare)


def bit_planes(codes: np.ndarray) -> np.ndarray:
    """Array of 64 planes; bit i of a plane belongs to fingerprint i."""
    bits = np.unpackbits(codes.astype("<u8").view("uint8"), bitorder="little").reshape(len(codes), 64)
    padded = np.zeros((64, -(-len(codes) // 64) * 64), "uint8")
    padded[:, :len(codes)] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view("uint64")


def within(differences: Iterator[np.ndarray], max_bits: int) -> np.ndarray | None:
    """Lanes with at most ``max_bits`` ones over all planes; None once no lane is left.

    The counters are bit planes themselves: plane k holds bit k of every
    lane's count.  A lane that passes the limit is marked for good.
    """
    width = int(max_bits + 1).bit_length()
    counters: list[np.ndarray] = []
    over = None
    for number, carry in enumerate(differences):
        if over is None:
            counters = [np.zeros_like(carry) for _ in range(width)]
            over = np.zeros_like(carry)
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        reached = np.full_like(over, ONES)
        for k in range(width):
            reached &= counters[k] if (max_bits + 1) >> k & 1 else ~counters[k]
        over |= reached
        if number % 4 == 3 and (over == ONES).all():
            return None
    return None if over is None else ~over


def lanes(mask: np.ndarray, n: int) -> np.ndarray:
    """Unpacked lanes of the last axis, cut to n."""
    return np.unpackbits(mask.view("uint8"), axis=-1, bitorder="little")[..., :n]


class Groups:
    """Labels of linked rows: each row holds the smallest row number that it is linked to."""

    def __init__(self, n: int) -> None:
        self.label = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.label[a], self.label[b]
            different = a != b
            a, b = np.minimum(a[different], b[different]), np.maximum(a[different], b[different])
            if not len(a):
                return
            np.minimum.at(self.label, b, a)
            while (self.label[self.label] != self.label).any():
                self.label = self.label[self.label]


def linked_rows(keys: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """Smallest linked row for each row, over rows sorted by key; only rows of one key are compared."""
    groups = Groups(len(codes))
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    small = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SMALL_BUCKET), sizes))
    for shift in range(1, int(sizes[sizes <= SMALL_BUCKET].max(initial=1))):
        # Row i against row i + shift, for all small buckets together.
        first = small[:-shift] if shift < len(small) else small[:0]
        second = small[shift:]
        same = keys[first] == keys[second]
        first, second = first[same], second[same]
        if not len(first):
            break
        one, two = bit_planes(codes[first]), bit_planes(codes[second])
        near = within((x ^ y for x, y in zip(one, two)), max_bits)
        if near is not None:
            hit = np.flatnonzero(lanes(near, len(first)))
            groups.link(first[hit], second[hit])
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        own = codes[start:start + size]
        planes = bit_planes(own)
        for at in range(0, size, 64):
            rows = own[at:at + 64]
            bits = -(rows[None, :] >> np.arange(64, dtype="uint64")[:, None] & np.uint64(1))
            near = within((p[None, at // 64:] ^ b[:, None] for p, b in zip(planes, bits)), max_bits)
            if near is not None:
                a, b = np.nonzero(lanes(near, size - at))
                groups.link(start + at + a, start + at + b)
    return groups.label


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` (ids) that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` holds one row ``id, code`` for each fingerprint.  A bucket of n
    linked fingerprints gives n - 1 links, never all of its pairs.
    """
    blocks = max_bits + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [F.struct(F.lit(i).alias("block"), F.expr(
        f"shiftrightunsigned(code, {a}) & {(1 << (b - a)) - 1 if b - a < 64 else -1}L").alias("value"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    rows = distinct.select("id", "code", F.explode(F.array(*parts)).alias("part")).select("id", "code", "part.*")
    hot = rows.groupBy("block", "value").count().where(F.col("count") > TILE)
    hot = hot.select("block", "value", F.ceil(F.col("count") / (TILE / 2)).cast("int").alias("tiles"))
    tiled = rows.join(hot, ["block", "value"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    own = F.pmod(F.xxhash64("id"), F.col("tiles"))
    units = tiled.select("id", "code", "block", "value", F.explode(F.transform(
        F.expr("sequence(0, tiles - 1)"), lambda t: F.struct(F.least(own, t).alias("x"), F.greatest(own, t).alias("y"))))
        .alias("tile")).select(F.xxhash64("block", "value", "tile.x", "tile.y").alias("unit"), "id", "code")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(rows: pd.DataFrame) -> pd.DataFrame:
            ids = rows["id"].to_numpy()
            label = linked_rows(rows["unit"].to_numpy(), rows["code"].to_numpy().view("uint64"), max_bits)
            linked = label != np.arange(len(label))
            return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})

        rest: list[pd.DataFrame] = []
        for batch in batches:
            last = batch["unit"].iloc[-1] if len(batch) else None
            if last is None or batch["unit"].iloc[0] == last:
                rest.append(batch)
                continue
            cut = int(np.flatnonzero((batch["unit"] != last).to_numpy())[-1]) + 1  # the last unit may go on
            yield found(pd.concat([*rest, batch.iloc[:cut]], ignore_index=True))
            rest = [batch.iloc[cut:]]
        if rest:
            yield found(pd.concat(rest, ignore_index=True))

    return units.repartition("unit").sortWithinPartitions("unit").mapInPandas(compare, "a bigint, b bigint")


def near_duplicate_groups(documents: DataFrame, shingle: int = 5, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document with an id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that a document reaches over links, its
    own included.  Null and empty texts have fingerprint zero and are linked
    like any other.  Repeated ids stay repeated; rows without an id are left
    out, since nothing could refer to them.
    """
    checkpoint_root(documents.sparkSession)
    coded = fingerprints(documents.where("doc_id is not null").select("doc_id", "text"), shingle).checkpoint()
    distinct = coded.groupBy("code").agg(F.min("doc_id").alias("id"))
    roots = connected_components(near_links(distinct.select("id", "code"), max_bits))
    groups = distinct.join(roots, distinct["id"] == roots["node"], "left").select(
        "code", F.coalesce("root", "id").alias("component_id"))
    return coded.join(groups, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle: int = 5, max_bits: int = 3) -> DataFrame:
    """The documents, all columns, with the smallest id of each near-duplicate group; rows without an id stay."""
    groups = near_duplicate_groups(documents, shingle, max_bits)
    return documents.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(
        documents.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, up to three differing bits."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, max_bits=3)

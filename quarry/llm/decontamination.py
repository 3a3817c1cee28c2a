"""Benchmark passages in training documents, found by spaced-seed hashing.

A spaced seed hashes the words at some fixed positions and ignores those
between, so a hash survives a replaced word.  The first two masks below hit every
stretch of 13 words in which up to two words differ; all four together do so for
10 words, and serve the items of 10 to 12 words.  Seeds of documents and
benchmark items are joined, and around each hit the aligned words are compared:
an item has leaked into a document if 80 % of a stretch of 13 words agree.

Items under ten words are hashed whole and have to agree in every word.  Up to
three words meet by chance in any text, so these must also stand alone in the
document, as a line or sentence.  In scripts without spaces between words, each
character counts as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import map_texts
from quarry.sources.tables import read_table

MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 5, 7, 8, 9), (0, 1, 3, 4, 5), (0, 1, 2, 6, 7),
         *(tuple(range(n)) for n in range(1, 10)))
WINDOW = 13
MIN_SHARE = 0.8
WHOLE_WORDS = 9  # items of up to so many words are hashed whole, by the masks from WHOLE_MASKS on
WHOLE_MASKS = 4
ALONE_WORDS = 3
WORDS = re.compile(r"\w+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters, without punctuation.
UNSPACED = ("\u0e01-\u0e3a\u0e40-\u0e4e\u0e50-\u0e59\u0e81-\u0edf\u1000-\u1049\u1050-\u109f\u1780-\u17d3\u17e0-\u17e9"
            "\u3005-\u3007\u3041-\u3096\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
            "\uff66-\uff9f\U00020000-\U0003ffff")
UNSPACED_CHARACTER = re.compile(f"[{UNSPACED}]")
MIXED_WORDS = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
BORDER = re.compile(r"""[\r\n\t.!?:;…|"“”„«»()\[\]{}<>*#=。！？：；「」『』（）।]""")
FACTORS = np.random.default_rng(5).integers(1, 2**63, (len(MASKS), max(map(len, MASKS))), dtype="uint64") | np.uint64(1)
FILTER_BITS = 24
MEMO_WORDS = 400_000


class WordCodes(dict):
    """31-bit codes of words, computed at first sight."""

    def __missing__(self, word: str) -> int:
        code = self[word] = crc32(word.encode("utf-8", "replace")) >> 1
        return code


def masks_for(n_words: int) -> range:
    """The numbers of the masks that find an item of so many words."""
    if n_words <= WHOLE_WORDS:
        return range(WHOLE_MASKS + n_words - 1, WHOLE_MASKS + n_words) if n_words else range(0)
    return range(2 if n_words >= WINDOW else WHOLE_MASKS)


def word_pattern(text: str) -> re.Pattern:
    return WORDS if text.isascii() or not UNSPACED_CHARACTER.search(text) else MIXED_WORDS


def standing_alone(text: str, places: list[int], n_words: int) -> list[int]:
    """Those places where so many words are a whole line or sentence of the text."""
    spans = [m.span() for m in word_pattern(text).finditer(text)]

    def border(i: int) -> bool:
        return i in (0, len(spans)) or BORDER.search(text, spans[i - 1][1], spans[i][0]) is not None
    return [i for i in places if border(i) and border(i + n_words)]


def seeds(codes: np.ndarray, masks: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each mask that fits, its number and the 64-bit hashes that begin at word 0, 1, ..."""
    for number in masks:
        mask, factors = MASKS[number], FACTORS[number]
        n = len(codes) - mask[-1]
        if n > 0:
            total = np.zeros(n, "uint64")
            for at, factor in zip(mask, factors):
                total += (codes[at:at + n].astype("uint64") + np.uint64(1)) * factor
            total ^= total >> np.uint64(29)
            yield number, (total * np.uint64(0x9E3779B97F4A7C15)).view("int64")


def seeded_places(rows: DataFrame, known: np.ndarray | None, filler: int,
                  masks: Iterable[int] = ()) -> DataFrame:
    """A row for each place of ``text`` with seeds: ``place, n_words, seeds, around``, beside the other columns.

    ``around`` holds the codes of the words from 12 before to 12 after the
    place, ``filler`` beyond the text's ends.  With ``known`` (a bit set over
    the lowest bits of the wanted seeds) other seeds are left out, and only ``masks``
    are used; without it, the masks that suit each text's length.
    """
    def prepare():
        codes = WordCodes()

        def found(text: str) -> tuple[list, list, list, int]:
            text = text.lower()
            words = word_pattern(text).findall(text)
            own = np.fromiter(map(codes.__getitem__, words), "int64", len(words))
            at: dict[int, list[int]] = {}
            used = masks_for(len(own)) if known is None else masks
            for mask, hashes in seeds(own, used):
                if known is None:
                    places = range(len(hashes))
                else:
                    slot = hashes & (1 << FILTER_BITS) - 1
                    places = np.flatnonzero(known[slot >> 6].view("uint64") >> (slot & 63).astype("uint64")
                                            & np.uint64(1)).tolist()
                    if places and WHOLE_MASKS <= mask < WHOLE_MASKS + ALONE_WORDS:
                        places = standing_alone(text, places, len(MASKS[mask]))
                for i in places:
                    at.setdefault(i, []).append(int(hashes[i]))
            edge = np.full(WINDOW - 1, filler)
            padded = np.concatenate([edge, own, edge]) if at else own
            return list(at), list(at.values()), [padded[i:i + 2 * WINDOW - 1] for i in at], len(words)

        def compute(texts: list[str]) -> tuple:
            if len(codes) > MEMO_WORDS:
                codes.clear()
            return tuple(zip(*map(found, texts)))
        return compute

    lists = map_texts(rows, "text", "places array<int>, hashes array<array<bigint>>, around array<array<int>>, "
                                    "n_words int", prepare)
    kept = [c for c in rows.columns if c != "text"]
    each = lists.select(*kept, "n_words", F.explode(F.arrays_zip("places", "hashes", "around")).alias("p"))
    return each.select(*kept, "n_words", F.col("p.places").alias("place"), F.col("p.hashes").alias("seeds"),
                       F.col("p.around").alias("around"))


def seed_filter(items: DataFrame) -> tuple[np.ndarray, list[int]]:
    """Bit set over the lowest bits of all item seeds (2 MB, however many items there are), and the masks in use."""
    slot = F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1)
    words = items.select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, int(seed & 63))").alias("bit"),
                         F.expr(f"shiftleft(1, least(n_words, {WINDOW}))").alias("length"))
    table = words.groupBy("word").agg(F.bit_or("bit").alias("bits"), F.bit_or("length").alias("lengths")).toArrow()
    known = np.zeros(1 << FILTER_BITS - 6, "int64")
    known[table.column("word").to_numpy()] = table.column("bits").to_numpy()
    lengths = int(np.bitwise_or.reduce(table.column("lengths").to_numpy(), initial=0))
    return known, sorted({m for n in range(WINDOW + 1) if lengths >> n & 1 for m in masks_for(n)})


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, matching_words`` for each document that holds a passage of an item.

    Words are compared in lower case and without punctuation.
    ``first_word`` is the place of the first agreeing seed in the document,
    ``matching_words`` the most words that agree in one stretch of 13.  Items
    of 10 to 12 words must agree in 80 % of their words, shorter ones in all; up
    to three words must be a line or sentence of their own.  Null and empty
    texts hold nothing; rows without an id are left out; repeated rows count once.
    """
    items = seeded_places(benchmark.where("item_id is not null").select("item_id", "text").distinct(), None, -2)
    items = items.select(
        "item_id", "n_words", F.explode("seeds").alias("seed"), F.col("around").alias("item_around"),
        F.ceil(MIN_SHARE * F.least("n_words", F.lit(WINDOW))).alias("needed"))
    known, masks = seed_filter(items)
    places = seeded_places(documents.where("doc_id is not null").select("doc_id", "text"), known, -1, masks)
    hits = places.select("doc_id", "place", "around", F.explode("seeds").alias("seed")).join(items, "seed")
    same = F.zip_with("around", "item_around", lambda a, b: (a == b).cast("int"))
    counts = F.transform(F.sequence(F.lit(1), F.lit(WINDOW)), lambda i: F.aggregate(
        F.slice(F.col("same"), i, WINDOW), F.lit(0), lambda total, x: total + x))
    matched = hits.withColumn("same", same).select("doc_id", "item_id", "place", "needed",
                                                   F.array_max(counts).alias("matching"))
    return matched.where("matching >= needed").groupBy("doc_id", "item_id").agg(
        F.min("place").cast("bigint").alias("first_word"), F.max("matching").cast("bigint").alias("matching_words"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no benchmark passage; rows without an id stay."""
    leaked = find_leaks(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti").select(documents.columns)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items that they hold."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

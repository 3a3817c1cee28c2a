"""Token ids of a corpus in compact binary blocks, written and read back with Spark.

Documents are encoded in ascending order of their ids.  Every task cuts its
stream of token ids into blocks of a fixed number of ids, splits each block
into byte planes (all lowest bytes, then all second bytes, ...), and compresses
every plane with Zstandard: the upper planes hold nearly constant bytes and
almost vanish.  A block is one row of a Parquet dataset:

=============  ===========================================================
``part``       number of the writing task; parts follow each other in order
``block``      number of the block in its part
``n_ids``      ids in the block
``planes``     four compressed planes, lowest byte first
``lead``       ids at the block's start that end a document of an earlier block
``lead_from``  place in the part where that document begins
``doc_ids``    documents that begin in this block, in order
``doc_sizes``  number of ids of each of them
=============  ===========================================================

Spark's own writer commits the files, so lost or repeated tasks leave no
partial data, and any storage that Spark reaches will do.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.llm.common import slices
from quarry.session import work_dir
from quarry.sources.tables import read_table

BLOCK_IDS = 1 << 16
MEMO_UNITS = 300_000
MARK = "\0"
# A piece ends where punctuation, a digit or a line break follows a letter, and a single line break is no part of the next word.
BORDERS = (r"(\pL)([\n!-@\[-`{-~])", r"([\x00!-~]\n)(\pL)")
BLOCKS = ("part int, block int, n_ids int, planes array<binary>, lead int, lead_from bigint, "
          "doc_ids array<bigint>, doc_sizes array<bigint>")
PIECES = "part int, begin bigint, doc_id bigint, n_tokens bigint, ids_crc32 bigint, block int, piece binary"


class ByteSymbols(dict):
    """The symbols that a byte-level tokenizer writes for a character's bytes, by code point, for ``str.translate``."""

    def __init__(self, pre_tokenizer) -> None:
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = "".join(symbols for symbols, _ in self.pre_tokenizer.pre_tokenize_str(chr(code)))
        return self[code]


class Encoder:
    """Token ids of texts as little-endian 32-bit integers, by a byte-level BPE tokenizer.

    Such a tokenizer starts a new piece at a single space before a word, and at
    ``BORDERS``.  Texts are therefore cut there, and the library runs once for
    each different part, here called a word.  A text with adjoining white space
    is encoded whole, as is one with a control string of the tokenizer, which
    gets its own id.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.uncut = [MARK, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.known: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}
        splitter = self.tokenizer.pre_tokenizer
        self.letters_stay_together = self.tokenizer.normalizer is None and isinstance(splitter, ByteLevel)
        self.symbols = ByteSymbols(splitter)
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = CharDelimiterSplit(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def encode_letters(self, words: list[str]) -> list[bytes]:
        """The same as ``encode`` for words of letters alone, with or without a space before them.

        Each is a single piece, so the library need not look for borders and merges all words in one call.
        """
        mark = self.symbols[ord(MARK)]
        text = "".join([w + MARK for w in words]).translate(self.symbols).replace(mark, f" {mark} ")
        ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends, data = np.flatnonzero(ids == self.merges.token_to_id(mark)) * 4, ids.tobytes()
        return [data[i:j] for i, j in zip([0, *(ends + 4).tolist()], ends.tolist())]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of words, or None for a word with adjoining white space at its edge."""
        letters = [w for w in words if w.removeprefix(" ").isalpha()] if self.letters_stay_together else []
        others = [*{*words}.difference(letters)]
        if letters:
            self.known.update(zip(letters, self.encode_letters(letters)))
        self.known.update(zip(others, self.encode(others)))
        self.known.update([(w, None) for w in others if w != "\n" and (w[:2].isspace() or w[-2:].isspace())])

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text; a null has none."""
        if len(self.known) > MEMO_UNITS:  # words that return are taken over from the older half
            self.older, self.known = self.known, {}
        known, older, texts = self.known, self.older, texts.cast(pa.large_string()).fill_null("")
        marked = pc.replace_substring(texts, " ", MARK + " ")
        for border in BORDERS:
            marked = pc.replace_substring_regex(marked, border, rf"\1{MARK}\2")
        split = pc.split_pattern(marked, MARK)
        words = split.flatten().dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in different if w not in known]
        known.update([(w, older[w]) for w in new if w in older])
        self.learn([w for w in new if w not in known])
        ids = pa.array([known[w] for w in different], pa.large_binary()).take(words.indices)
        coded = pc.binary_join(type(split).from_arrays(split.offsets, ids), pa.scalar(b"", ids.type)).to_pylist()  # null where a word has None
        for mark in self.uncut:
            for i in np.flatnonzero(pc.match_substring(texts, mark)).tolist():
                coded[i] = None
        return [self.encode([texts[i].as_py()])[0] if x is None else x for i, x in enumerate(coded)]


@lru_cache(1)
def shared_encoder(tokenizer_file: str) -> Encoder:
    """The Python worker's own encoder; later tasks of the worker find its words known."""
    return Encoder(tokenizer_file)


def pack(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of a block of ids."""
    planes = np.ascontiguousarray(ids.astype("<u4").view("uint8").reshape(-1, 4).T)
    return [zstandard.compress(p.tobytes(), 3) for p in planes]


def unpack(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of a block from its compressed planes."""
    rows = [np.frombuffer(zstandard.decompress(p), "uint8") for p in planes]
    return np.ascontiguousarray(np.stack(rows, 1)).view("<u4").reshape(n_ids)


class BlockWriter:
    """Cuts a stream of documents into blocks and keeps the index of what begins where."""

    def __init__(self, part: int) -> None:
        self.part, self.number, self.at = part, 0, 0
        self.ids = np.zeros(0, "<u4")
        self.docs: list[tuple[int, int | None, int]] = []  # begin, id and size of those not yet in a block
        self.last_begin, self.end = 0, 0

    def add(self, doc_ids: list[int | None], coded: list[bytes]) -> Iterator[tuple]:
        for doc_id, data in zip(doc_ids, coded):
            self.docs.append((self.end, doc_id, len(data) // 4))
            self.end += len(data) // 4
        ids = np.concatenate([self.ids, np.frombuffer(b"".join(coded), "<u4")])
        full = len(ids) // BLOCK_IDS * BLOCK_IDS
        self.ids = ids[full:].copy()
        for start in range(0, full, BLOCK_IDS):
            yield self.block(ids[start:start + BLOCK_IDS])

    def finish(self) -> Iterator[tuple]:
        if len(self.ids):
            yield self.block(self.ids)

    def block(self, ids: np.ndarray) -> tuple:
        n = bisect_left(self.docs, self.at + len(ids), key=lambda d: d[0])
        docs, self.docs = self.docs[:n], self.docs[n:]
        lead = docs[0][0] - self.at if docs else len(ids)
        row = (self.part, self.number, len(ids), pack(ids), lead, self.last_begin,
               [d[1] for d in docs], [d[2] for d in docs])
        self.last_begin = docs[-1][0] if docs else self.last_begin
        self.number += 1
        self.at += len(ids)
        return row


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``doc_id, text`` and write the ids in ascending order of ``doc_id``, nulls first.

    Every document ends with ``end_id``; a null or empty text has that id
    alone.  Rows with equal ids stay apart, ordered by text.
    """
    schema = to_arrow_schema(StructType.fromDDL(BLOCKS))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = shared_encoder(tokenizer_file), BlockWriter(TaskContext.get().partitionId())
        end = np.array([end_id], "<u4").tobytes()
        for rows in slices(batches, "text"):
            coded = [x + end for x in encoder(rows.column("text"))]
            for row in writer.add(rows.column("doc_id").to_pylist(), coded):
                yield record_batch([row], schema)
        for row in writer.finish():
            yield record_batch([row], schema)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(path)


def block_pieces(block: dict) -> Iterator[tuple]:
    """Rows of ``PIECES``: whole documents with their checksum, parts of others with their bytes."""
    data, part, number = unpack(block["planes"], block["n_ids"]).tobytes(), block["part"], block["block"]
    at = block["lead"]
    if at:
        yield part, block["lead_from"], None, None, None, number, data[:4 * at]
    for doc_id, size in zip(block["doc_ids"], block["doc_sizes"]):
        piece, begin = data[4 * at:4 * (at + size)], number * BLOCK_IDS + at
        whole = len(piece) == 4 * size
        yield part, begin, doc_id, size, crc32(piece) if whole else None, number, None if whole else piece
        at += size


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token dataset: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before, ``ids_crc32`` is the
    checksum of the document's ids as little-endian 32-bit integers.  Blocks
    are decoded where they lie; only documents that cross a block's border are
    put together from their pieces.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    schema = to_arrow_schema(StructType.fromDDL(PIECES))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield record_batch(list(block_pieces(batch.slice(i, 1).to_pylist()[0])), schema)

    found = blocks.mapInArrow(pieces, PIECES)
    crossing = found.where("ids_crc32 is null").groupBy("part", "begin").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("block", "piece"))).alias("pieces"))
    data = F.unhex(F.array_join(F.transform("pieces", lambda p: F.hex(p["piece"])), ""))
    columns = ["part", "begin", "doc_id", "n_tokens", "ids_crc32"]
    documents = found.where("ids_crc32 is not null").select(columns).union(
        crossing.withColumn("ids_crc32", F.crc32(data)).select(columns))
    # One row for each file part, a number that the writer's partitioning bounds.
    sizes = sorted((r["part"], r["n"]) for r in blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    before, total = [], 0
    for part, n in sizes:
        before.append((part, total))
        total += n
    offsets = F.broadcast(spark.createDataFrame(before, "part int, before bigint"))
    return documents.join(offsets, "part").select("doc_id", (F.col("before") + F.col("begin")).alias("start"),
                                                  "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read the files back, and describe each document in them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = f"{work_dir(spark, 'token-files')}/tokens"
    write_token_files(read_table(spark, data_dir, "documents"), path, f"{folder}/byte_bpe_50k.json", end_id=2)
    return read_token_files(spark, path)

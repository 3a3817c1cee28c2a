"""SentencePiece encoding and decoding on a lattice that Spark joins together.

Texts fall into units: runs of letters or of other characters, with the spaces
before them.  No piece of the vocabulary crosses a unit's border (this is
checked), so each different unit is encoded once:

1. its substrings, no longer than the longest piece, are joined to the table of
   pieces; the matches are the edges of the unit's lattice;
2. a fold over the edges of each unit picks the pieces.

The longest piece that begins at a character stands for all edges there, as the
others begin that piece.

There are two folds.  ``best_paths`` is the Viterbi search for vocabularies whose
scores are log-probabilities.  ``merged_pairs`` is for vocabularies of merged
pairs (BPE), whose scores are ranks: there the encoding isn't the path with the
best sum, but joins neighbours again and again, the best-ranked piece first.
Both work on many units side by side.

Nothing is shuffled.  The task that reads the documents sends on the different
substrings of a block of new units as 64-bit keys, then these units, and at last the
documents as numbers of units.  The broadcast join keeps the order of rows, so all
edges of a unit arrive before it.  Different texts may share a key, so the fold
compares each match with its piece.  A task forgets its units when they fill
``KNOWN_CHARS`` characters, so its memory doesn't grow with the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quarry.llm.common import slices
from quarry.operators.partitioning import ensure_parallelism
from quarry.sources.tables import read_table

SPACE = "▁"
MAX_UNIT = 128
KNOWN_CHARS = 8_000_000
SLICE_BYTES = 250_000
BLOCK_CHARS = 100_000
UNKNOWN_COST = 1e6
KEY_FACTOR = 0x9E3779B97F4A7C15
NUMBERED = pa.schema({"key": pa.int64(), "data": pa.binary()})
FOUND = pa.schema({"number": pa.int32(), "unit": pa.string()})
DOCS = pa.schema({"doc_id": pa.int64(), "numbers": pa.list_(pa.int32())})
UNITS = rf"{SPACE}*[\pL\pM]+|{SPACE}*[^\pL\pM{SPACE}]+|{SPACE}+"
BORDER = b"\xff"  # no text holds this byte


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores by id, the id of byte 0 (bytes stand for unknown characters), and the kind of score."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    first_byte: int
    merges: bool

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        scores = tuple(model.get_score(i) for i in ids)
        ranks = [s for i, s in enumerate(scores) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        return cls(tuple(model.id_to_piece(i) for i in ids), scores, model.piece_to_id("<0x00>"),
                   all(s == int(s) for s in ranks))

    def byte_ids(self) -> range:
        return range(self.first_byte, self.first_byte + 256)

    def usable(self) -> list[tuple[str, int, float]]:
        """Pieces that texts can contain; control pieces such as ``<s>`` stand before the bytes."""
        found = [(p, i, s) for i, (p, s) in enumerate(zip(self.pieces, self.scores)) if i >= self.first_byte + 256]
        if len(units(pa.array([p for p, _, _ in found], pa.string())).flatten()) != len(found):
            raise ValueError("a piece of this vocabulary holds letters beside other characters")
        return found

    def longest(self) -> int:
        return max((len(p) for p, _, _ in self.usable()), default=1)

    def spelled(self) -> np.ndarray:
        """The code points of each piece in its row, then zeros."""
        found = np.zeros((len(self.pieces), self.longest() + 1), "uint32")
        for piece, i, _ in self.usable():
            found[i, :len(piece)] = code_points([piece])
        return found

    def shorter_pieces(self) -> np.ndarray:
        """In row i, at column n: the id of the piece that is the first n characters of piece i, or -1; the last row has none."""
        ids = {p: i for p, i, _ in self.usable()}
        found = np.full((len(self.pieces) + 1, self.longest() + 2), -1, "int32")
        for piece, i in ids.items():
            found[i, 1:len(piece) + 1] = [ids.get(piece[:n], -1) for n in range(1, len(piece) + 1)]
        return found


def units(texts: pa.Array) -> pa.ListArray:
    """The units of each text, in which ``SPACE`` stands for spaces."""
    marked = pc.replace_substring_regex(texts.cast(pa.large_string()), UNITS, rb"\0" + BORDER)
    parts = pc.split_pattern(marked, BORDER)
    offsets, inner = parts.offsets.to_numpy(), np.ones(len(parts.values), bool)
    inner[offsets[1:] - 1] = False  # nothing follows the last border
    return pa.ListArray.from_arrays(pa.array(offsets - np.arange(len(offsets)), pa.int32()), parts.values.filter(pa.array(inner)))


def code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")


def substring_places(lengths: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Where the substrings of each size begin in texts that stand one after another, the shortest first."""
    place, end = np.arange(lengths.sum()), np.repeat(np.cumsum(lengths), lengths)
    for size in range(1, longest + 1):
        inside = place + size <= end
        place, end = place[inside], end[inside]
        yield place


def text_keys(letters: np.ndarray, lengths: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """A key for each substring, in the order of ``substring_places``."""
    keys = np.zeros(len(letters), "uint64")
    for i, place in enumerate(substring_places(lengths, longest)):
        keys[place] = (keys[place] + letters[place + i]) * np.uint64(KEY_FACTOR)
        yield keys[place].view("int64")


def merged_starts(edges: np.ndarray, score: np.ndarray) -> list[int]:
    """Where the symbols of one unit begin after all pair merges, in n log n steps."""
    n, longest = len(edges), edges.shape[1] - 2
    size, before = [1] * n, list(range(-1, n - 1))

    def pair(left: int) -> tuple[float, int, int, int] | None:
        middle = left + size[left]
        end = middle + size[middle] if middle < n else middle
        piece = edges[left, end - left] if middle < end <= left + longest else -1
        return None if piece < 0 else (-score[piece], left, middle, end)

    queue = [p for p in map(pair, range(n)) if p]
    heapify(queue)
    while queue:
        _, left, middle, end = heappop(queue)
        if size[left] != middle - left or size[middle] != end - middle:
            continue  # one of the two has merged with another symbol
        size[left], size[middle] = end - left, 0
        if end < n:
            before[end] = left
        for start in (before[left], left):
            if start >= 0 and (found := pair(start)):
                heappush(queue, found)
    return [i for i, width in enumerate(size) if width]


def merged_pairs(edges: np.ndarray, first: np.ndarray, n: int, score: np.ndarray) -> np.ndarray:
    """Fold of pair merges over units of ``n`` characters: the places where their pieces begin.

    In every round each unit joins its best pair, the leftmost among equals, so
    units that still merge have equally many symbols and stay rows of one array.
    """
    if n > MAX_UNIT:
        return np.concatenate([np.array(merged_starts(edges[f:f + n], score)) + f for f in first])
    begins, borders = [], first[:, None] + np.arange(n + 1)
    while borders.shape[1] > 2 and len(borders):
        width = np.minimum(borders[:, 2:] - borders[:, :-2], edges.shape[1] - 1)
        rank = score[edges[borders[:, :-2], width]]
        best = rank.argmax(1)
        merges = rank[np.arange(len(rank)), best] > -np.inf
        begins.append(borders[~merges, :-1].ravel())
        borders, best = borders[merges], best[merges]
        stays = np.ones(borders.shape, bool)
        stays[np.arange(len(best)), best + 1] = False
        borders = borders[stays].reshape(len(best), borders.shape[1] - 1)
    return np.concatenate([*begins, borders[:, :-1].ravel()])


def best_paths(edges: np.ndarray, first: np.ndarray, n: int, score: np.ndarray) -> np.ndarray:
    """Viterbi fold: the same result as ``merged_pairs``, for the path with the largest sum of scores.

    A character without a piece costs more than any piece.
    """
    best, came = np.zeros((n + 1, len(first))), np.zeros((n + 1, len(first)), "int64")
    for end in range(1, n + 1):
        size = np.arange(1, min(edges.shape[1] - 2, end) + 1)
        step = score[edges[first + end - size[:, None], size[:, None]]]
        step[0] = np.maximum(step[0], -UNKNOWN_COST)
        paths = best[end - size] + step
        chosen = paths.argmax(0)
        best[end], came[end] = paths.max(0), end - 1 - chosen
    begins, at = [], np.full(len(first), n)
    while at.any():
        at = came[at, np.arange(len(first))]
        begins.append(first + at)
    return np.unique(np.concatenate(begins))


def unit_ids(edges: np.ndarray, lengths: np.ndarray, letters: np.ndarray, vocabulary: Vocabulary,
             score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of units, one after another, and how many each unit has; ``letters`` are the units' code points.

    Units are folded in parts, cut wherever no piece holds both neighbours.
    """
    reach = np.arange(len(edges)) + np.where(edges >= 0, np.arange(edges.shape[1], dtype="int32"), np.int32(1)).max(1)
    first = np.flatnonzero(np.maximum.accumulate(np.concatenate([[0], reach[:-1]])) <= np.arange(len(edges)))
    parts = np.diff(first, append=len(edges))
    fold, begins = merged_pairs if vocabulary.merges else best_paths, np.zeros(len(edges), bool)
    for n in np.unique(parts).tolist():
        begins[fold(edges, first[parts == n], n, score)] = True

    starts = np.flatnonzero(begins)
    ids = edges[starts, np.diff(starts, append=len(edges))]
    unknown, width = ids < 0, np.ones(len(ids), "int64")
    if unknown.any():
        codes = letters[starts[unknown]]
        width[unknown] = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
        ids = np.repeat(ids, width)
        coded = codes.tobytes().decode("utf-32-le").encode()
        ids[np.repeat(unknown, width)] = np.frombuffer(coded, "uint8").astype("int32") + vocabulary.first_byte
    return ids, np.add.reduceat(width, np.searchsorted(starts, np.cumsum(lengths) - lengths))


def unit_numbering(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from documents to rows of ``NUMBERED``: keys of substrings, after them a row with the units that hold them or with documents.

    Unit 0 begins a new count.
    """
    def data(units: pa.RecordBatch, docs: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"data": b"".join(p.serialize().to_pybytes() for p in (units, docs))}], NUMBERED)

    def number_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest = vocabulary.longest()
        no_units, no_docs = (pa.RecordBatch.from_pylist([], schema) for schema in (FOUND, DOCS))
        known, chars = {}, 0
        for rows in slices(batches, "text", SLICE_BYTES):
            if chars > KNOWN_CHARS:
                known, chars = {}, 0
            before, texts = len(known), pc.replace_substring(rows.column("text").cast(pa.large_string()).fill_null(""), " ", SPACE)
            found = units(pc.replace_substring_regex(texts, r"\A((?s:.))", SPACE + r"\1"))
            different = found.values.dictionary_encode()
            # Most units hold a SPACE, so they take less memory as bytes than as strings.
            numbers = np.array([known.setdefault(u, len(known)) for u in different.dictionary.cast(pa.large_binary()).to_pylist()], "int32")
            new = [u.decode() for u in islice(known, before, None)]
            borders = np.cumsum([0, *map(len, new)])
            chars += int(borders[-1])
            cuts = np.unique(np.searchsorted(borders, np.arange(0, borders[-1], BLOCK_CHARS))).tolist()
            for i, j in zip(cuts, [*cuts[1:], len(new)]):
                for keys in text_keys(code_points(new[i:j]), np.diff(borders[i:j + 1]), longest):
                    different_keys = pc.unique(pa.array(keys))
                    yield pa.RecordBatch.from_arrays([different_keys, pa.nulls(len(different_keys), pa.binary())], schema=NUMBERED)
                yield data(pa.RecordBatch.from_arrays([pa.array(np.arange(before + i, before + j, dtype="int32")), pa.array(new[i:j], pa.string())], schema=FOUND), no_docs)
            coded = pa.ListArray.from_arrays(found.offsets, pa.array(numbers[different.indices.to_numpy()], pa.int32()))
            yield data(no_units, pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), coded], schema=DOCS))
    return number_units


def lattice_edges(numbered: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``key, id, data``: the substrings that are pieces; rows with ``data`` pass through."""
    usable = vocabulary.usable()
    lengths = np.array([len(p) for p, _, _ in usable], "int64")
    longest = np.zeros(lengths.sum(), "int64")  # the key of the longest substring from each letter on
    for place, key in zip(substring_places(lengths, vocabulary.longest()), text_keys(code_points([p for p, _, _ in usable]), lengths, vocabulary.longest())):
        longest[place] = key
    keys = longest[np.cumsum(lengths) - lengths].tolist()
    if len({*keys}) < len(keys):
        raise ValueError("two pieces of this vocabulary have the same key")
    table = numbered.sparkSession.createDataFrame([(key, i) for key, (_, i, _) in zip(keys, usable)], "key bigint, id int")
    # The vocabulary's size bounds this broadcast.
    return numbered.join(F.broadcast(table), "key", "left").where("id is not null or data is not null").select("key", "id", "data")


def longest_pieces(letters: np.ndarray, lengths: np.ndarray, substrings: np.ndarray, pieces: np.ndarray, spelled: np.ndarray) -> np.ndarray:
    """The id of the longest piece that begins at each letter, or -1; ``pieces`` has the match of each substring's key."""
    longest, at = np.full(len(letters), -1, "int32"), 0
    for size, place in enumerate(substring_places(lengths, spelled.shape[1] - 1), 1):
        piece = pieces[substrings[at:at + len(place)]]
        at += len(place)
        matched = piece >= 0
        place, piece = place[matched], piece[matched]
        same = spelled[piece, size] == 0
        for i in range(size):
            same &= letters[place + i] == spelled[piece, i]
        longest[place[same]] = piece[same]
    return longest


def matched_substrings(letters: np.ndarray, lengths: np.ndarray, longest: int, keys: pa.Array) -> np.ndarray:
    """For each substring, in the order of ``substring_places``: the place of its key in ``keys``, or ``len(keys)``."""
    return np.concatenate([pc.index_in(pa.array(k), value_set=keys).fill_null(len(keys)).to_numpy()
                           for k in text_keys(letters, lengths, longest)])


def folding(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from the rows of ``lattice_edges`` to ``doc_id, ids``."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = np.array([*vocabulary.scores, -np.inf])  # the last one is that of id -1, no piece
        shorter, spelled = vocabulary.shorter_pieces(), vocabulary.spelled()
        flat, ends, edges = np.zeros(0, "int32"), np.zeros(1, "int64"), []
        for batch in batches:
            at, matches = 0, batch.select(["key", "id"])
            for row in np.flatnonzero(batch.column("data").is_valid().to_numpy(zero_copy_only=False)).tolist():
                edges.append(matches.slice(at, row - at))
                message = pa.BufferReader(batch.column("data")[row].as_py())
                found, docs = (pa.ipc.read_record_batch(pa.ipc.read_message(message), s) for s in (FOUND, DOCS))
                if found.num_rows:
                    if found.column("number")[0].as_py() == 0:
                        flat, ends = flat[:0], ends[:1]
                    new, joined = found.column("unit").to_pylist(), pa.Table.from_batches(edges).combine_chunks()
                    letters, lengths = code_points(new), np.array([*map(len, new)])
                    substrings = matched_substrings(letters, lengths, spelled.shape[1] - 1, pa.array(joined["key"].to_numpy()))
                    longest = longest_pieces(letters, lengths, substrings, np.append(joined["id"].to_numpy(), np.int32(-1)), spelled)
                    ids, sizes = unit_ids(shorter[longest], lengths, letters, vocabulary, score)
                    flat, ends = np.concatenate([flat, ids]), np.concatenate([ends, ends[-1] + np.cumsum(sizes)])
                edges, at = [], row + 1
                if docs.num_rows:
                    numbers = docs.column("numbers").flatten().to_numpy()
                    sizes = ends[numbers + 1] - ends[numbers]
                    borders = np.concatenate([[0], np.cumsum(sizes)])
                    ids = flat[np.repeat(ends[numbers] - borders[:-1], sizes) + np.arange(borders[-1])]
                    offsets = borders[docs.column("numbers").offsets.to_numpy()]
                    yield pa.RecordBatch.from_arrays([docs.column("doc_id"), pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))], ["doc_id", "ids"])
            edges.append(matches.slice(at))
    return fold


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, ids``: the token ids of every text, without control tokens.

    A null or empty text has no ids; repeated rows and null document ids stay.
    """
    numbered = ensure_parallelism(documents.select("doc_id", "text")).mapInArrow(
        unit_numbering(vocabulary), from_arrow_schema(NUMBERED))
    return lattice_edges(numbered, vocabulary).mapInArrow(folding(vocabulary), "doc_id bigint, ids array<int>")


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of an array of token ids; control tokens say nothing."""
    codes = [p.replace(SPACE, " ").encode().hex() for p in vocabulary.pieces]
    for i in range(vocabulary.first_byte + 256):
        codes[i] = f"{i - vocabulary.first_byte:02x}" if i >= vocabulary.first_byte else ""
    table = F.split(F.lit(",".join(codes)), ",")
    text = F.decode(F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), "")), "UTF-8")
    return F.substring(text, F.lit(2), F.length(text))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, and the number of characters that decoding them gives back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = Vocabulary.load(f"{folder}/piece_bpe_32k.model")
    coded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    # As a generated row, the decoded text is computed once for both columns that use it.
    decoded = coded.select("doc_id", "ids", F.explode(F.array(decode_ids(F.col("ids"), vocabulary))).alias("decoded"))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids",
                          F.length("decoded").cast("bigint").alias("decoded_chars"),
                          F.crc32(F.encode("decoded", "UTF-8")).alias("decoded_crc32"))

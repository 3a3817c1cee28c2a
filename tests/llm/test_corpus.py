"""Operators over a whole corpus: near duplicates, benchmark leaks, token files, pieces, the pipeline.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import components, decontamination, pieces, simhash, token_files
from quarry.llm.simhash import linked_rows
from quarry.session import work_dir

DOCS = "doc_id bigint, text string, id string, code string, place int"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
TEXTS = [None, "", " ", "a", "one two  three\n\n four ", "déjà vu 東京 😀", "word " * 3000, "x" * 2000, "a\tb\n c", "word " * 3000]


def brute_groups(codes, max_bits):
    label = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if int(codes[i] ^ codes[j]).bit_count() <= max_bits:
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return label


@pytest.mark.parametrize("small", [2, 1000])
def test_bit_planes_match_brute_force(monkeypatch, small):
    monkeypatch.setattr(simhash, "SMALL_BUCKET", small)
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 30, dtype="uint64")
    codes = np.concatenate([base ^ np.uint64(1 << 5), base ^ np.uint64(7), base ^ np.uint64(0xF00), base])
    assert linked_rows(np.zeros(len(codes), "int64"), codes, 3).tolist() == brute_groups(codes, 3)


def test_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(i, 100) for i in range(101, 140)] + [(7, 7), (None, 3), (2, 1)]
    got = components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {(r.node, r.root) for r in got} == {(i, 0) for i in range(1, 21)} | {(i, 100) for i in range(101, 140)}


def test_near_duplicates_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)  # many tiles, also in small buckets
    rows = [(i, t, "x", "y", 0) for i, t in enumerate(TEXTS)] + [(3, "a", "x", "y", 0), (None, "a", "x", "y", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    got = simhash.near_duplicate_groups(docs, 3).collect()
    codes = {i: simhash.fingerprint(t or "", 3) for i, t in enumerate(TEXTS)}
    label = brute_groups(np.array(list(codes.values()), "uint64"), 3)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{codes[i]:016x}", label[i]) for i in codes}
    assert len(got) == len(TEXTS) + 1
    kept = simhash.without_near_duplicates(docs, 3)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {None, *label}


ITEM = "the quick brown fox jumps over a lazy dog while nine small birds sing in the old green tree"


def test_leaks_survive_two_replaced_words(spark):
    words = ITEM.split()
    replaced = [*words[:3], "cat", *words[4:9], "then", *words[10:13]]  # 13 words, two of them new
    docs = [(1, "Well: " + ITEM.upper() + "!"), (2, " ".join(replaced)), (3, " ".join(words[:12])), (4, None), (5, ""),
            (6, " ".join(reversed(words))), (None, ITEM), (1, "Well: " + ITEM.upper() + "!")]
    documents = spark.createDataFrame([(i, t, "x", "y", 0) for i, t in docs], DOCS)
    items = spark.createDataFrame([(9, ITEM), (9, ITEM), (8, "in the old"), (None, ITEM), (7, None)], "item_id bigint, text string")
    got = decontamination.find_leaks(documents, items).collect()
    # The twelve leading words of document 3 are 12 of a stretch of 13.
    assert {(r.doc_id, r.item_id, r.matching_words) for r in got} == {(1, 9, 13), (2, 9, 11), (3, 9, 12)}
    kept = decontamination.without_leaks(documents, items)
    assert kept.columns == documents.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["4", "5", "6", "None"]
    assert decontamination.find_leaks(documents, items.limit(0)).count() == 0


@pytest.mark.parametrize("size", [10, 11, 12, 13])
def test_seeds_hit_all_placings_of_two_replaced_words(size):
    masks = decontamination.masks_for(size)
    item = np.arange(size)
    want = list(decontamination.seeds(item, masks))
    for a in range(size):
        for b in range(a):
            text = np.where((item == a) | (item == b), 99, item)
            assert any((x == y).any() for (_, x), (_, y) in zip(want, decontamination.seeds(text, masks))), (a, b)


def test_short_items_survive_two_replaced_words(spark):
    words = ITEM.split()[:10]
    docs = [(10 * a + b, " ".join("new" if i in (a, b) else w for i, w in enumerate(words))) for a in range(10) for b in range(a)]
    documents = spark.createDataFrame(docs, "doc_id bigint, text string")
    items = spark.createDataFrame([(1, " ".join(words))], "item_id bigint, text string")
    assert {(r.doc_id, r.matching_words) for r in decontamination.find_leaks(documents, items).collect()} == {(i, 8) for i, _ in docs}


def test_items_under_ten_words_leak_verbatim(spark):
    items = {1: "What is the capital of France?", 2: "法国的首都是哪里？", 3: "Who won?", 4: "one two three four five six seven eight nine",
             5: "水的化学式是什么，它在多少度的时候会结成冰？", 6: "?!"}
    docs = {1: "Q7 what is the capital of France and why", 2: "问：法国的首都是哪里？答：巴黎", 3: "So: who won? They did.", 4: "They know who won the game.",
            5: "zero " + items[4] + " ten", 6: "what is the capital of Spain", 7: "我想知道水的化学式是什么，它在多少度的时候会结成冰", 8: "one two three four five six seven eight ten"}
    found = decontamination.find_leaks(spark.createDataFrame(list(docs.items()), "doc_id bigint, text string"),
                                       spark.createDataFrame(list(items.items()), "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.matching_words) for r in found} == {
        (1, 1, 1, 6), (2, 2, 1, 8), (3, 3, 1, 2), (5, 4, 1, 9), (7, 5, 4, 13)}


@needs_tokenizers
def test_token_files_round_trip(spark, monkeypatch):
    from tokenizers import Tokenizer

    rows = [(10 - i, t, "x", "y", 0) for i, t in enumerate(TEXTS)]
    path = work_dir(spark, "test-tokens") + "/t"
    token_files.write_token_files(spark.createDataFrame(rows, DOCS), path, f"{TOKENIZERS}/byte_bpe_50k.json", 2)
    got = sorted(map(tuple, token_files.read_token_files(spark, path).collect()))
    model, start, want = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json"), 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


@needs_tokenizers
def test_words_are_encoded_once_whatever_follows_them():
    encoder = token_files.Encoder(f"{TOKENIZERS}/byte_bpe_50k.json")
    # Made-up texts: words beside punctuation, digits, line breaks, white space and control strings.
    texts = ["A thing. One thing###\nThing thing###", None, "", "it's 'so, don'ts!\n\nNew  line\n one\n\n\n two\t\tx \n", "\n", " \na", "a\0b c",
             "x<|endoftext|>y z<|endoftext|", "Été²½ 東京。\nabc123def_g\r\nh\u0301i\x1cj\xa0 k", "\n\n a   b\n"]
    assert encoder(pa.array(texts)) == encoder.encode([t or "" for t in texts])
    known = len(encoder.known)
    encoder(pa.array(["A thing. One### thing, One. thing###"]))
    assert len(encoder.known) == known


def test_documents_that_cross_blocks(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 8)
    docs = [np.arange(n, dtype="<u4") + 70_000 for n in (3, 5, 1, 30, 7, 2)]
    writer = token_files.BlockWriter(0)
    blocks = [*writer.add(list(range(6)), [d.tobytes() for d in docs]), *writer.finish()]
    names = [c.split()[0] for c in token_files.BLOCKS.split(", ")]
    found: dict[int, bytes] = {}
    for block in blocks:
        for _, begin, _, size, crc, _, piece in token_files.block_pieces(dict(zip(names, block))):
            if crc is None:
                found[begin] = found.get(begin, b"") + piece
            else:
                assert crc == zlib.crc32(next(d for d in docs if len(d) == size).tobytes())
    assert found == {9: docs[3].tobytes(), 39: docs[4].tobytes()} or all(
        any(v == d.tobytes() for d in docs) for v in found.values())


@needs_tokenizers
def test_pieces_match_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = f"{TOKENIZERS}/piece_bpe_32k.model"
    vocabulary, library = pieces.Vocabulary.load(model), SentencePieceProcessor(model_file=model)
    texts = [t for t in TEXTS if not t or len(t) < 1500] + ["Tokenization's odd: aaaaaaaaa, 12345!"]
    docs = spark.createDataFrame([(i, t, "x", "y", 0) for i, t in enumerate(texts)], DOCS)
    coded = pieces.encode_texts(docs, vocabulary)
    got = coded.select("doc_id", "ids", pieces.decode_ids(coded.ids, vocabulary).alias("text")).collect()
    assert sorted((r.doc_id, r.ids) for r in got) == [(i, library.encode(t or "")) for i, t in enumerate(texts)]
    assert {r.doc_id: r.text for r in got} == {i: t or "" for i, t in enumerate(texts)}


@needs_tokenizers
def test_long_runs_match_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = f"{TOKENIZERS}/piece_bpe_32k.model"
    library, rng = SentencePieceProcessor(model_file=model), np.random.default_rng(2)
    texts = ["-" * 300, "=" * 200, "x" * 2000, "на" * 90, "a " + " " * 400 + "b", "東京都" * 100, "😀" * 150, "-" * 129 + "\n" * 300]
    texts += ["".join(rng.choice(list(letters), 5000)) for letters in ("etaoinshr", "оеаинтсрв", "=-_*#.", "0123456789")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.ids for r in pieces.encode_texts(docs, pieces.Vocabulary.load(model)).collect()}
    assert got == {i: library.encode(t) for i, t in enumerate(texts)}


def test_a_substring_of_many_units_is_joined_once(spark):
    names = tuple(f"<0x{i:02X}>" for i in range(256)) + ("a", "b", "ab")
    vocabulary = pieces.Vocabulary(names, (0.0,) * 256 + (-3.0, -3.0, -1.0), 0, merges=True)
    docs = spark.createDataFrame([(1, " ".join("ab" * n for n in range(1, 40)))], "doc_id bigint, text string").coalesce(1)
    numbered = docs.mapInArrow(pieces.unit_numbering(vocabulary), pieces.from_arrow_schema(pieces.NUMBERED))
    assert pieces.lattice_edges(numbered, vocabulary).where("id is not null").count() == 3


def test_rows_that_pass_the_join_grow_with_the_text_alone():
    names = tuple(f"<0x{i:02X}>" for i in range(256)) + ("abcdefghijklmnop",)
    vocabulary = pieces.Vocabulary(names, (0.0,) * 257, 0, merges=True)
    letters = np.random.default_rng(3).choice(list("abcdefgh"), (5000, 12))
    text = " ".join("".join(word) for word in letters)
    docs = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    sent = [d for rows in pieces.unit_numbering(vocabulary)(iter([docs])) for d in rows.column("data").to_pylist() if d]
    assert len(text) < sum(map(len, sent)) < 4 * len(text)


def test_a_match_by_key_alone_is_no_piece():
    names = tuple(f"<0x{i:02X}>" for i in range(256)) + ("ab", "abc")
    spelled = pieces.Vocabulary(names, (0.0,) * 258, 0, merges=True).spelled()
    letters, lengths, substrings = pieces.code_points(["abba"]), np.array([2, 2]), np.array([0, 1, 1, 0, 2, 3])
    for matches, longest in (([-1, -1, 256, 256], [256, -1, -1, -1]), ([-1, -1, 257, -1], [-1] * 4), ([256, -1, -1, -1], [-1] * 4)):
        assert pieces.longest_pieces(letters, lengths, substrings, np.array(matches), spelled).tolist() == longest


def test_best_path_over_log_probabilities(spark):
    names = tuple(f"<0x{i:02X}>" for i in range(256)) + ("▁a", "b", "c", "bc", "▁ab", "▁")
    vocabulary = pieces.Vocabulary(names, (0.0,) * 256 + (-1.0, -3.0, -3.0, -2.0, -2.5, -1.0), 0, merges=False)
    docs = spark.createDataFrame([(1, "abc"), (2, "ab"), (3, "a" + "bc" * 200)], "doc_id bigint, text string")
    got = {r.doc_id: [names[i] for i in r.ids] for r in pieces.encode_texts(docs, vocabulary).collect()}
    assert got == {1: ["▁a", "bc"], 2: ["▁ab"], 3: ["▁a"] + ["bc"] * 200}
    vocabulary = pieces.Vocabulary(names + ("cb",), vocabulary.scores + (-9.0,), 0, merges=False)
    got = {r.doc_id: r.ids for r in pieces.encode_texts(docs, vocabulary).collect()}
    assert got[3] == [256] + [259] * 200
    assert pieces.encode_texts(docs.where("false"), vocabulary).collect() == []

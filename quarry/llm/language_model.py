"""Log-likelihood of whole documents under a small recurrent language model.

A gated recurrent network reads a document word by word and predicts each next
word.  Its output is factored into classes: first the class of the word, then
the word within it.  The most frequent words have learnt places in 32 classes.
All others fall into 32 more by their last two bytes, where a word's share
follows its count in the corpus, so every word has a probability, unseen ones too.

Counts cover all training documents.  They stay distributed: only the most
frequent words are sent to the tasks, and rarer ones are looked up by a join.

The network learns from all training documents too.  It gets its shape from a
first few in one task.  Then every task trains it further on its own documents,
and the mean of the tasks' networks goes into the next round.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heapreplace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language import sigmoid
from quarry.operators.partitioning import ensure_parallelism
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

CLASSES, MEMBERS, TAILS = 32, 32, 32
LEARNT = CLASSES * MEMBERS
HIDDEN = 16
END = b""  # no word is empty
COMMON_WORDS = 200_000
COUNTED_WORDS = 500_000
POOL_TOKENS = 4_000_000
LANES, WINDOW = 256, 64
FIRST_DOCUMENTS, ROUNDS = 600, 2
LEARNT_TOKENS, LEARNT_RUN = 1_000_000, 4_096


def is_unlearnt(doc_id: Column) -> Column:
    """True for the fifth of the rows that neither counts nor network learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(True))


def words_of(text: bytes | None) -> list[bytes]:
    """Words between white space, A to Z in lower case, and the end of the text."""
    return [*(text or b"").lower().split(), END]


def tail_class(word: bytes) -> int:
    return crc32(word[-2:]) % TAILS


def count_words(documents: DataFrame) -> DataFrame:
    """How often each word stands in the column ``text``, ends of texts included: ``word``, ``n``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(words_of(text.as_py()))
                if len(found) > COUNTED_WORDS:
                    yield result()
                    found.clear()
        yield result()

    texts = ensure_parallelism(documents.select(F.col("text").cast("binary").alias("text")))
    return texts.mapInArrow(work, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------- the network

def new_network(counts: np.ndarray, tails: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    """A network that starts from the words' plain frequencies: ``counts`` of learnt words, ``tails`` of the other classes."""
    rng = np.random.default_rng(seed)
    shares = np.zeros(LEARNT)
    shares[:len(counts)] = counts
    shares = shares.reshape(CLASSES, MEMBERS)
    network = {"read": rng.normal(0, 0.1, (LEARNT + TAILS, 3 * HIDDEN)), "keep": rng.normal(0, 0.2, (HIDDEN, 3 * HIDDEN)),
               "class": np.zeros((HIDDEN, CLASSES + TAILS)), "class_bias": np.log(np.concatenate([shares.sum(1), tails]) + 0.5),
               "word": np.zeros((CLASSES, HIDDEN, MEMBERS)), "word_bias": np.log(shares + 1e-9)}
    return {k: v.astype("float32") for k, v in network.items()}


def read_window(network: dict, ids: np.ndarray, starts: np.ndarray, state: np.ndarray, kept: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """States before each word, and the state after the window; ``starts`` marks the first words of documents."""
    before = np.empty((*ids.shape, HIDDEN), "float32")
    gates_keep, new_keep = network["keep"][:, :2 * HIDDEN], network["keep"][:, 2 * HIDDEN:]
    for t in range(len(ids)):
        state = state * ~starts[t, :, None]
        before[t] = state
        x = network["read"][ids[t]]
        gates = sigmoid(x[:, :2 * HIDDEN] + state @ gates_keep)
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + (reset * state) @ new_keep)
        if kept is not None:
            kept.append((state, update, reset, new))
        state = state + update * (new - state)
    return before, state


def log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores) @ np.ones((scores.shape[1], 1), "float32"))


def word_logs(network: dict, states: np.ndarray, ids: np.ndarray, grad: dict | None = None) -> np.ndarray | tuple:
    """Natural log-probability of each word given the state before it; with ``grad``, also the states' error."""
    group = np.where(ids < LEARNT, ids // MEMBERS, ids - LEARNT + CLASSES)
    classes = log_softmax(states @ network["class"] + network["class_bias"])
    rows = np.arange(len(ids))
    logs = classes[rows, group]
    if grad is not None:
        error = np.exp(classes)
        error[rows, group] -= 1
        grad["class"], grad["class_bias"] = states.T @ error, error.sum(0)
        above = error @ network["class"].T
    order = np.argsort(group, kind="stable")
    edges = np.searchsorted(group[order], np.arange(CLASSES + 1))
    for c in range(CLASSES):
        part = order[edges[c]:edges[c + 1]]
        if not len(part):
            continue
        members = log_softmax(states[part] @ network["word"][c] + network["word_bias"][c])
        place = np.arange(len(part)), ids[part] % MEMBERS
        logs[part] += members[place]
        if grad is not None:
            error = np.exp(members)
            error[place] -= 1
            grad["word"][c], grad["word_bias"][c] = states[part].T @ error, error.sum(0)
            above[part] += error @ network["word"][c].T
    return logs if grad is None else (logs, above)


def window_gradient(network: dict, ids: np.ndarray, starts: np.ndarray, real: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradient of a window's loss, by backpropagation to its first word and no further; and the state after it."""
    kept: list = []
    grad = {k: np.zeros_like(v) for k, v in network.items()}
    before, after = read_window(network, ids, starts, state, kept)
    above = np.zeros_like(before)
    _, above[real] = word_logs(network, before[real], ids[real], grad)
    keep, flow = network["keep"], np.zeros_like(state)
    errors = np.empty((*ids.shape, 3 * HIDDEN), above.dtype)
    for t in range(len(ids) - 1, -1, -1):
        state, update, reset, new = kept[t]
        d_new = flow * update * (1 - new * new)
        d_reset_state = d_new @ keep[:, 2 * HIDDEN:].T
        gates = np.concatenate([flow * (new - state) * update * (1 - update), d_reset_state * state * reset * (1 - reset)], 1)
        grad["keep"][:, :2 * HIDDEN] += state.T @ gates
        grad["keep"][:, 2 * HIDDEN:] += (reset * state).T @ d_new
        errors[t, :, :2 * HIDDEN], errors[t, :, 2 * HIDDEN:] = gates, d_new
        flow = flow * (1 - update) + d_reset_state * reset + gates @ keep[:, :2 * HIDDEN].T + above[t]
        flow *= ~starts[t, :, None]
    order = np.argsort(ids, axis=None, kind="stable")
    words, first = np.unique(ids.ravel()[order], return_index=True)
    grad["read"][words] = np.add.reduceat(errors.reshape(-1, 3 * HIDDEN)[order], first)
    return grad, after


def in_lanes(documents: list[np.ndarray], lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents one after another in lanes of about the same length: word ids, starts, and each word's document (-1: none)."""
    load = [(0, lane) for lane in range(min(lanes, len(documents)))]
    heapify(load)
    placed = []
    for i in sorted(range(len(documents)), key=lambda i: -len(documents[i])):
        at, lane = load[0]
        placed.append((i, at, lane))
        heapreplace(load, (at + len(documents[i]), lane))
    shape = max(load, default=(0, 0))[0], len(load)
    ids, starts, owner = np.zeros(shape, "int32"), np.ones(shape, bool), np.full(shape, -1, "int32")
    for i, at, lane in placed:
        end = at + len(documents[i])
        ids[at:end, lane], owner[at:end, lane], starts[at + 1:end, lane] = documents[i], i, False
    return ids, starts, owner


def train(network: dict, documents: list[np.ndarray], steps: int = 420, lanes: int = 64, window: int = 32,
          rate: float = 0.01) -> dict:
    """Fit the network to documents of word ids, window by window, again from the start after the last one.

    There are at least ``steps`` steps, and every window passes once at least.  The state goes on from window to
    window, the gradient doesn't.
    """
    network = dict(network)
    ids, starts, owner = in_lanes(documents, lanes)
    steps = max(steps, -(-len(ids) // window))
    m, v = ({k: np.zeros_like(x) for k, x in network.items()} for _ in range(2))
    state = np.zeros((ids.shape[1], HIDDEN), "float32")
    for step in range(1, steps + 1):
        at = (step - 1) * window % (-(-len(ids) // window) * window)
        part = slice(at, at + window)
        real = owner[part] >= 0
        grad, state = window_gradient(network, ids[part], starts[part], real, state)
        now = rate * (1 - 0.9 * step / steps)
        for k, g in grad.items():  # Adam
            g = g / real.sum()
            m[k] = 0.9 * m[k] + 0.1 * g
            v[k] = 0.99 * v[k] + 0.01 * g * g
            network[k] = (network[k] - now * m[k] / (1 - 0.9**step) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)).astype("float32")
    return network


def document_logs(network: dict, documents: list[np.ndarray]) -> np.ndarray:
    """Base-10 log-probability of each document, its words read whole and in order."""
    ids, starts, owner = in_lanes(documents, LANES)
    total = np.zeros(len(documents))
    state = np.zeros((ids.shape[1], HIDDEN), "float32")
    for at in range(0, len(ids), WINDOW):
        part = slice(at, at + WINDOW)
        before, state = read_window(network, ids[part], starts[part], state)
        real = owner[part] >= 0
        total += np.bincount(owner[part][real], word_logs(network, before[real], ids[part][real]), len(documents))
    return total / np.log(10)


# ---------------------------------------------------------------- the corpus

def word_places(words: list[bytes], place: dict[bytes, int], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places among the common words (-1: rarer), and the ids that the network reads."""
    at = np.fromiter((place.get(w, -1) for w in words), "int32", len(words))
    found = ids[at]
    rare = np.flatnonzero(at < 0)
    found[rare] = [LEARNT + tail_class(words[i]) for i in rare]
    return at, found


def common_words(counts: DataFrame, most: int) -> tuple[list[bytes], np.ndarray]:
    """At most ``most`` words and their counts, the most frequent first; words of about the same count come or stay out together."""
    size = F.floor(16 * F.log2("n"))
    least, total = None, 0
    for row in sorted(counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).collect(), reverse=True):
        total += row.words
        if total > most:
            break
        least = row.size
    rows = counts.where(size >= F.lit(least)).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return rows.column("word").to_pylist(), rows.column("n").to_numpy()


def trained_on(documents: DataFrame, network: dict, learnt: dict[bytes, int], **how: float) -> dict:
    """The mean of the networks that the tasks make of ``network``, each from its own rows of ``text``, weighted by their words.

    A task reads its texts in pools of about ``LEARNT_TOKENS`` words; the state starts anew after ``LEARNT_RUN`` words of a text.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, texts, size, total = network, [], 0, 0
        for batch in batches:
            for text in batch.column("text"):
                words = words_of(text.as_py())
                ids = np.array([learnt[w] if w in learnt else LEARNT + tail_class(w) for w in words], "int32")
                texts += [ids[i:i + LEARNT_RUN] for i in range(0, len(ids), LEARNT_RUN)]
                size += len(ids)
                if size > LEARNT_TOKENS:
                    own, texts, size, total = train(own, texts, **how), [], 0, total + size
        if texts:
            own, total = train(own, texts, **how), total + size
        if total:
            values = np.concatenate([own[k].ravel() for k in network]).astype("float64")
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype="int32")), pa.array(values * total),
                                              pa.array(np.full(len(values), total))], ["place", "value", "words"])

    found = documents.mapInArrow(fit, "place int, value double, words bigint").groupBy("place").agg(
        (F.sum("value") / F.sum("words")).alias("value")).toArrow().sort_by("place")
    if not found.num_rows:
        return network
    parts = np.split(found.column("value").to_numpy().astype("float32"), np.cumsum([v.size for v in network.values()])[:-1])
    return {k: part.reshape(v.shape) for (k, v), part in zip(network.items(), parts)}


def fit_language_model(documents: DataFrame, counts: DataFrame) -> dict:
    """The network and the counts that tasks need.

    ``counts`` are those of :func:`count_words` over all of ``documents``.  The
    network learns from all of them as well: about ``FIRST_DOCUMENTS``, dealt by
    hash, come first and again and again, as networks that start apart have no
    useful mean; all others follow in ``ROUNDS`` rounds.  The 1,024 most
    frequent words have places of their own in it.
    """
    words, n = common_words(counts, COMMON_WORDS)
    ids = np.array([*(i if i < LEARNT else LEARNT + tail_class(w) for i, w in enumerate(words)), 0], "int32")
    # The share of a word in its class needs the class's size without the learnt words.
    tail = F.crc32(F.expr("right(word, 2)").cast("binary")) % TAILS
    totals = {r.tail: (r.tokens, r.words) for r in
              counts.groupBy(tail.alias("tail")).agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).collect()}
    tails = np.array([totals.get(t, (0, 0)) for t in range(TAILS)], "float64")
    every = tails.sum(0)
    for word, k in zip(words[:LEARNT], n):
        tails[tail_class(word)] -= k, 1
    place = dict(zip(words, range(len(words))))
    learnt = {w: i for i, w in enumerate(words[:LEARNT])}
    network = new_network(n[:LEARNT], tails[:, 0])

    texts = documents.select(F.xxhash64("doc_id").alias("draw"), "doc_id", F.col("text").cast("binary").alias("text"))
    first = min(1.0, FIRST_DOCUMENTS / max(1, documents.count()))
    edges = [min(int(-(2**63) + share * 2**64), 2**63 - 1) for share in np.linspace(first, 1, ROUNDS + 1)]
    start = texts.where(F.col("draw") <= F.lit(edges[0])).repartition(1).sortWithinPartitions("doc_id", "text")
    network = trained_on(start, network, learnt)
    if first < 1:
        for i, (low, high) in enumerate(zip(edges, edges[1:])):
            part = texts.where((F.col("draw") > F.lit(low)) & (F.col("draw") <= F.lit(high)))
            network = trained_on(ensure_parallelism(part), network, learnt, steps=50, lanes=LANES, rate=0.003 / (i + 1))
    return {"network": network, "place": place, "ids": ids,
            "logs": np.log10(np.append(n, 0.5) + 0.5), "tails": np.log10(tails[:, 0] + 0.5 * (tails[:, 1] + 1)),
            "tokens": int(every[0]), "words": int(every[1])}


SCORED = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, rare array<binary>"


def score_documents(documents: DataFrame, counts: DataFrame, model: dict) -> DataFrame:
    """Word counts and log-probabilities (base 10) of every text: by plain frequency, and by the network.

    Null texts count as empty and consist of their end alone.  Repeated rows
    are scored each by itself, an empty table gives an empty result, and
    columns other than ``doc_id`` and ``text`` are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        place, ids, logs, tails = (known[k] for k in ("place", "ids", "logs", "tails"))
        rows, texts = [], []

        def result() -> pa.RecordBatch:
            scores = document_logs(known["network"], texts)
            columns = [list(c) for c in zip(*rows)]
            columns[4] = scores + columns[4]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        names = [c.split()[0] for c in SCORED.split(", ")]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                at, found = word_places(words, place, ids)
                common, tail = at >= 0, found >= LEARNT
                of_words = logs[at]  # 0 for rarer words, which follow after their join
                rows.append((doc_id, len(words), int(common.sum()), of_words.sum(),
                             (of_words[tail] - tails[found[tail] - LEARNT]).sum(), [words[i] for i in np.flatnonzero(~common)]))
                texts.append(found)
                size += len(words)
                if size > POOL_TOKENS:
                    yield result()
                    rows, texts, size = [], [], 0
        if rows:
            yield result()

    checkpoint_root(documents.sparkSession)
    texts = ensure_parallelism(documents.select("doc_id", F.col("text").cast("binary").alias("text")))
    scored = texts.mapInArrow(work, SCORED).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    n = F.coalesce("n", F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.sum(F.log10(n + 0.5)).alias("more"), F.count_if(n > 0).alias("more_known")))
    more, size = F.coalesce("more", F.lit(0.0)), np.log10(model["tokens"] + 0.5 * (model["words"] + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model["tokens"]).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + more - F.col("n_tokens") * F.lit(float(size))).alias("base_score"),
        (F.col("score") + more).alias("score"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document; a fifth is held out from counts and network."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    checkpoint_root(spark)
    learnt = documents.where(~is_unlearnt(F.col("doc_id")))
    counts = count_words(learnt).checkpoint()
    scores = score_documents(documents, counts, fit_language_model(learnt, counts))
    return scores.select("doc_id", is_unlearnt(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")

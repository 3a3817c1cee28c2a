"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a word in both directions and gives, at
every byte, a probability for each language.  A document's probabilities pool
those of all its bytes (their geometric mean).  Words are the sequences, so a
word that repeats is read once in a task and counted as often as it stands.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import is_held_out, map_texts
from quarry.operators.text_counts import top_per_group
from quarry.sources.tables import read_table

WORDS = regex.compile(r"\p{L}+")
UNKNOWN = "und"
LEARNT_BYTES = 24  # longer words are learnt in parts, but read whole up to WHOLE_BYTES
WHOLE_BYTES = 65_536
MEMO_WORDS = 600_000
BATCH = 4096


def byte_matrix(words: list[str], most: int = LEARNT_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the words (rows of at most ``most``, longer words take several), lengths, and each row's word."""
    data, owner = [], []
    for i, word in enumerate(words):
        raw = word.encode("utf-8", "replace")
        for start in range(0, len(raw), most):
            data.append(raw[start:start + most])
            owner.append(i)
    lengths = np.fromiter(map(len, data), "int64", len(data))
    width = int(lengths.max(initial=1))
    flat = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in data), "uint8")
    return flat.reshape(len(data), width), lengths, np.asarray(owner, "int64")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def new_model(languages: list[str], hidden: int = 16, seed: int = 7) -> dict:
    rng = np.random.default_rng(seed)
    model = {"out": rng.normal(0, 0.1, (2 * hidden, len(languages))), "out_bias": np.zeros(len(languages))}
    for side in ("f", "b"):
        model[side + "x"] = rng.normal(0, 0.3, (256, 3 * hidden))  # input weights and bias of each byte
        model[side + "h"] = rng.normal(0, 0.3, (hidden, 3 * hidden))
    return {k: v.astype("float32") for k, v in model.items()}


def read_side(model: dict, side: str, data: np.ndarray, mask: np.ndarray, keep: list | None = None) -> list[np.ndarray]:
    """States after each byte in one direction; ``keep`` gets what the backward pass needs."""
    wx, wh = model[side + "x"], model[side + "h"]
    size = wh.shape[0]
    h = np.zeros((len(data), size), "float32")
    steps = range(data.shape[1]) if side == "f" else range(data.shape[1] - 1, -1, -1)
    states: list[np.ndarray] = [h] * data.shape[1]
    for t in steps:
        x = wx[data[:, t]]
        gates = sigmoid(x[:, :2 * size] + h @ wh[:, :2 * size])
        z, r = gates[:, :size], gates[:, size:]
        n = np.tanh(x[:, 2 * size:] + (r * h) @ wh[:, 2 * size:])
        new = h + mask[:, t, None] * z * (n - h)
        if keep is not None:
            keep.append((t, h, z, r, n))
        states[t] = h = new
    return states


def position_log_probabilities(model: dict, data: np.ndarray, mask: np.ndarray, keep=None) -> np.ndarray:
    """Log-probabilities of shape (rows, bytes, languages)."""
    forward = read_side(model, "f", data, mask, keep and keep[0])
    backward = read_side(model, "b", data, mask, keep and keep[1])
    states = np.concatenate([np.stack(forward, 1), np.stack(backward, 1)], 2)
    if keep:
        keep[2].append(states)
    scores = states @ model["out"] + model["out_bias"]
    scores -= scores.max(2, keepdims=True)
    return scores - np.log(np.exp(scores).sum(2, keepdims=True))


def gradients(model: dict, data: np.ndarray, mask: np.ndarray, target: np.ndarray) -> tuple[float, dict]:
    """Mean cross-entropy over all bytes and its gradient, by backpropagation through time."""
    class Kept(list):
        def __bool__(self) -> bool:
            return True

    keep = (Kept(), Kept(), Kept())
    logs = position_log_probabilities(model, data, mask, keep)
    states, weight = keep[2][0], mask / mask.sum()
    loss = -float((logs[np.arange(len(data)), :, target] * weight).sum())
    error = np.exp(logs)
    error[np.arange(len(data)), :, target] -= 1
    error *= weight[:, :, None]
    grad = {"out": np.einsum("bth,btl->hl", states, error), "out_bias": error.sum((0, 1))}
    above = error @ model["out"].T
    size = model["fh"].shape[0]
    for side, steps, part in (("f", keep[0], above[:, :, :size]), ("b", keep[1], above[:, :, size:])):
        wh = model[side + "h"]
        gx, gh, flow = np.zeros_like(model[side + "x"]), np.zeros_like(wh), np.zeros((len(data), size), "float32")
        for t, h, z, r, n in reversed(steps):
            flow = flow + part[:, t]
            m = mask[:, t, None]
            dn = flow * m * z * (1 - n * n)
            dz = flow * m * (n - h) * z * (1 - z)
            drh = dn @ wh[:, 2 * size:].T
            dr = drh * h * r * (1 - r)
            gates = np.concatenate([dz, dr], 1)
            gh[:, :2 * size] += h.T @ gates
            gh[:, 2 * size:] += (r * h).T @ dn
            np.add.at(gx, data[:, t], np.concatenate([gates, dn], 1))
            flow = flow * (1 - m * z) + drh * r + gates @ wh[:, :2 * size].T
        grad[side + "x"], grad[side + "h"] = gx, gh
    return loss, grad


def train(words: list[str], languages: list[str], steps: int = 500, batch: int = 384, rate: float = 0.01) -> dict:
    """Fit the network to words with their languages; each language fills the same share of a batch."""
    names = sorted(set(languages))
    if not names:
        return {"languages": []}
    data, lengths, owner = byte_matrix(words)
    mask = (np.arange(data.shape[1]) < lengths[:, None]).astype("float32")
    target = np.searchsorted(names, languages)[owner]
    rows = [np.flatnonzero(target == k) for k in range(len(names))]
    model, rng = new_model(names), np.random.default_rng(11)
    m, v = ({k: np.zeros_like(x) for k, x in model.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pick = np.concatenate([rng.choice(r, max(1, batch // len(names))) for r in rows])
        width = int(lengths[pick].max())
        _, grad = gradients(model, data[pick, :width], mask[pick, :width], target[pick])
        now = rate * (1 - 0.9 * step / steps)
        for k, g in grad.items():  # Adam
            m[k] = 0.9 * m[k] + 0.1 * g
            v[k] = 0.99 * v[k] + 0.01 * g * g
            model[k] = (model[k] - now * m[k] / (1 - 0.9**step)
                        / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)).astype("float32")
    return {"languages": names, **model}


def word_evidence(model: dict, words: list[str]) -> np.ndarray:
    """For each word, the summed log-probabilities of its bytes, and in the last column their number."""
    total = np.zeros((len(words), len(model["languages"]) + 1))
    sizes = np.fromiter(map(len, words), "int64", len(words))
    order, start = np.argsort(sizes, kind="stable"), 0
    while start < len(order):
        end = min(start + BATCH, len(order))
        while end - start > 1 and (end - start) * sizes[order[end - 1]] > BATCH * LEARNT_BYTES:
            end = (start + end) // 2
        rows, start = order[start:end], end
        data, lengths, owner = byte_matrix([words[i] for i in rows], WHOLE_BYTES)
        mask = (np.arange(data.shape[1]) < lengths[:, None]).astype("float32")
        logs = position_log_probabilities(model, data, mask)
        found = np.concatenate([np.einsum("btl,bt->bl", logs, mask), lengths[:, None]], 1)
        np.add.at(total, rows[owner], found)
    return total


def fit_language(documents: DataFrame, max_documents: int = 2_000, max_words: int = 60_000) -> dict:
    """Learn from ``text`` and non-null ``lang`` of documents that aren't held out.

    At most ``max_documents`` documents and ``max_words`` of their (word,
    language) pairs are used.  They are drawn by hash from the whole table, as
    many for each language, so a rare language is learnt as well.
    """
    known = documents.where(F.col("lang").isNotNull() & ~is_held_out(F.col("doc_id")))
    languages = max(known.select("lang").distinct().count(), 1)
    sample = top_per_group(known.select("lang", "doc_id").distinct(), ["lang"], [F.xxhash64("doc_id"), F.col("doc_id")],
                           max(max_documents // languages, 1))
    word = F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("word")
    pairs = known.join(F.broadcast(sample.drop("rank")), ["lang", "doc_id"]).select("lang", word).distinct()
    rows = top_per_group(pairs, ["lang"], [F.xxhash64("word", "lang"), F.col("word")], max(max_words // languages, 1)).toArrow()
    return train(rows.column("word").to_pylist(), rows.column("lang").to_pylist())


def predict_language(documents: DataFrame, model: dict) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score`` (its pooled probability).

    A text that is null or has no letter, and any text when nothing could be
    learnt, gives ``und`` with score 0.  All other columns stay.
    """
    def prepare():
        names = model["languages"]
        place: dict[str, int] = {}
        known = [np.zeros((0, len(names) + 1))]

        def compute(texts: list[str]) -> tuple[list[str], list[float]]:
            if not names:
                return [UNKNOWN] * len(texts), [0.0] * len(texts)
            if len(place) > MEMO_WORDS:
                place.clear()
                known[:] = [known[0][:0]]
            found = [WORDS.findall(text.lower()) for text in texts]
            new = [w for w in dict.fromkeys(w for words in found for w in words) if w not in place]
            if new:
                place.update(zip(new, range(len(place), len(place) + len(new))))
                known[:] = [np.concatenate([known[0], word_evidence(model, new)])]
            languages, scores = [], []
            for words in found:
                if not words:
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = known[0][np.fromiter(map(place.__getitem__, words), "int64", len(words))].sum(0)
                pooled = total[:-1] / total[-1]
                p = np.exp(pooled - pooled.max())
                languages.append(names[int(p.argmax())])
                scores.append(float(p.max() / p.sum()))
            return languages, scores
        return compute

    return map_texts(documents, "text", "lang_pred string, score double", prepare)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth is held out from learning."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    found = predict_language(documents.select("doc_id", "text"), fit_language(documents))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

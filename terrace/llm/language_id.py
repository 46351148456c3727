"""Language identification by a bidirectional recurrent network over bytes.

A gated recurrent network reads the bytes of a text forwards and backwards
and labels every position with language probabilities; their mean over all
positions is the document's. It is trained here, by backpropagation
through time, on a bounded sample of texts with a known language. Whole
texts are read, in pieces of 64 bytes that are processed side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.tables import read

UNKNOWN = "und"
_STEPS, _HIDDEN, _SIDE_BY_SIDE = 64, 8, 2048
_KIND = "struct<lang_pred: string, score: double>"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(table: np.ndarray, recurrent: np.ndarray, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after each step of one direction: (steps, hidden, texts). ``table`` has the input part of the gates by byte."""
    size = recurrent.shape[1]
    state = np.zeros((size, steps.shape[1]), np.float32)
    out = np.empty((len(steps), *state.shape), np.float32)
    for t, byte in enumerate(steps):
        given, back = np.take(table, byte, axis=1), recurrent @ state
        gates = _sigmoid(given[: 2 * size] + back[: 2 * size])
        keep, reset = gates[:size], gates[size:]
        new = np.tanh(given[2 * size :] + reset * back[2 * size :])
        if trace is not None:
            trace.append((state, back[2 * size :], keep, reset, new))
        state = new + keep * (state - new)
        out[t] = state
    return out


def _backward(recurrent: np.ndarray, steps: np.ndarray, trace: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the byte table and the recurrent weights, given those of the states."""
    carried, d_recurrent, d_given = 0.0, np.zeros_like(recurrent), []
    for t in range(len(steps) - 1, -1, -1):
        before, back, keep, reset, new = trace[t]
        slope = slopes[t] + carried
        d_new = slope * (1 - keep) * (1 - new * new)
        d_keep = slope * (before - new) * keep * (1 - keep)
        d_reset = d_new * back * reset * (1 - reset)
        d_given.append(np.concatenate([d_keep, d_reset, d_new]))
        d_back = np.concatenate([d_keep, d_reset, d_new * reset])
        d_recurrent += d_back @ before.T
        carried = slope * keep + recurrent.T @ d_back
    seen = np.eye(256, dtype=np.float32)[steps[::-1].ravel()]
    return np.concatenate(d_given, axis=1) @ seen, d_recurrent


def _pieces(text: bytes) -> bytes:
    """The lower-cased bytes, filled up with zeros to whole pieces."""
    return text.lower().replace(b"\0", b" ").ljust(-(-len(text) // _STEPS) * _STEPS, b"\0")


@dataclass
class ByteTagger:
    """A trained network: languages, and weights of both directions and of the output."""

    languages: list[str]
    weights: list[np.ndarray]

    @classmethod
    def trained(cls, texts: list[str], labels: list[str], epochs: int = 8, seed: int = 7) -> ByteTagger:
        languages = sorted(set(labels))
        chance = np.random.default_rng(seed)
        shapes = [(3 * _HIDDEN, 256), (3 * _HIDDEN, _HIDDEN)] * 2 + [(len(languages), 2 * _HIDDEN), (len(languages), 1)]
        tagger = cls(languages, [chance.normal(0, 0.3, shape).astype(np.float32) for shape in shapes])
        pieces, target = [], []
        for text, label in zip(texts, labels, strict=True):
            found = np.frombuffer(_pieces(text.encode()), np.uint8).reshape(-1, _STEPS)
            pieces.append(found)
            target += [languages.index(label)] * len(found)
        data, target = np.concatenate([np.zeros((0, _STEPS), np.uint8), *pieces]), np.array(target, int)
        mean = [np.zeros_like(w) for w in tagger.weights]
        square = [np.zeros_like(w) for w in tagger.weights]
        done, batches = 0, max(1, len(data) // 256)
        for epoch in range(epochs if len(languages) > 1 else 0):
            for some in np.array_split(chance.permutation(len(data)), batches):
                done += 1
                rate = 0.02 * (1 - (done - 1) / (epochs * batches))
                for w, slope, m, s in zip(tagger.weights, tagger._slopes(data[some].T, target[some]), mean, square, strict=True):
                    m += 0.1 * (slope - m)
                    s += 0.01 * (slope * slope - s)
                    w -= rate * (m / (1 - 0.9**done)) / (np.sqrt(s / (1 - 0.99**done)) + 1e-6)
        return tagger

    def _labels(self, steps: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities at every position, and the states they come from."""
        table, recurrent, table_back, recurrent_back, out, bias = self.weights
        forth, back = traces or (None, None)
        states = np.concatenate([_read(table, recurrent, steps, forth), _read(table_back, recurrent_back, steps[::-1], back)[::-1]], axis=1)
        odds = np.exp(np.clip(out @ states + bias, -30, 30))
        return odds / odds.sum(axis=1, keepdims=True), states

    def _slopes(self, steps: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all positions."""
        traces: tuple[list, list] = ([], [])
        found, states = self._labels(steps, traces)
        found[:, target, np.arange(len(target))] -= 1
        found *= (steps != 0)[:, None, :] / max(1, np.count_nonzero(steps))
        out = np.einsum("tcb,thb->ch", found, states, optimize=True)
        slopes = self.weights[4].T @ found
        forth = _backward(self.weights[1], steps, traces[0], slopes[:, :_HIDDEN])
        back = _backward(self.weights[3], steps[::-1], traces[1], slopes[::-1, _HIDDEN:])
        return [*forth, *back, out, found.sum(axis=(0, 2))[:, None]]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean language probabilities over all positions of each text; texts must not be empty."""
        filled = [_pieces(text) for text in texts]
        data = np.frombuffer(b"".join(filled), np.uint8).reshape(-1, _STEPS)
        sums = np.empty((len(data), len(self.languages)))
        for at in range(0, len(data), _SIDE_BY_SIDE):
            steps = np.ascontiguousarray(data[at : at + _SIDE_BY_SIDE].T)
            sums[at : at + _SIDE_BY_SIDE] = np.einsum("tcb,tb->bc", self._labels(steps)[0], (steps != 0).astype(np.float32))
        first = np.cumsum([0] + [len(x) // _STEPS for x in filled[:-1]])
        total = np.add.reduceat(sums, first, axis=0)
        return total / total.sum(axis=1, keepdims=True)


def train(docs: DataFrame, sample: int = 300) -> ByteTagger:
    """Train on the whole texts of about ``sample`` documents with a language, drawn by hash.

    Rows are counted first, so that tasks send the driver no more than the
    sample, however many they are. Repeated rows are drawn together.
    """
    known = docs.where("lang is not null and text is not null and text rlike '\\\\p{L}'").select("lang", "text", F.xxhash64("doc_id", "text").alias("order"))
    count = docs.where("lang is not null and text is not null").count()
    if count > sample:
        known = known.where(F.col("order") < (sample << 64) // count - (1 << 63))
    rows = known.orderBy("order", "lang").limit(2 * sample).collect()
    return ByteTagger.trained([row.text for row in rows], [row.lang for row in rows])


def language(text: Column, tagger: ByteTagger) -> Column:
    """Most likely language and its probability; ``und`` and 0 for null, for texts without a letter and if none was learnt."""

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = texts.to_pylist()
            known = [i for i, x in enumerate(rows) if x and tagger.languages and any(map(str.isalpha, x))]
            found = [{"lang_pred": UNKNOWN, "score": 0.0}] * len(rows)
            for at in range(0, len(known), 1000):
                some = known[at : at + 1000]
                chances = tagger.probabilities([rows[i].encode() for i in some])
                for i, best, chance in zip(some, chances.argmax(axis=1).tolist(), chances.max(axis=1).tolist(), strict=True):
                    found[i] = {"lang_pred": tagger.languages[best], "score": min(1.0, chance)}
            yield pa.array(found, pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))

    return F.arrow_udf(predict, _KIND)(text)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def with_known_language(docs: DataFrame, least_score: float = 0.4) -> DataFrame:
    """The documents whose language is recognised with at least this probability, columns as they are."""
    tagger = train(docs.where(~_held_out()))
    return docs.where(language(F.col("text"), tagger)["score"] >= least_score)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = read(spark, base_dir, "documents")
    found = language(F.col("text"), train(docs.where(~_held_out())))
    return docs.select("doc_id", _held_out().alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")

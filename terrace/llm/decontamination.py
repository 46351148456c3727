"""Finding benchmark passages in documents, small edits included.

If a passage of length m occurs with at most k edits, at least
``m + 1 - q - k * q`` of its q-grams occur unchanged, on neighbouring
diagonals (position in the text less position in the passage). So shared
q-grams are counted per passage in overlapping bands of diagonals, bands
with fewer are dropped, and the rest are verified by an alignment within
the band. Short passages use shorter q-grams, so that one at least survives
every edit that the budget allows. Texts are compared as UTF-8 bytes with ASCII letters in lower
case and any ASCII white space as a space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.tables import read

_LONGEST_Q = 8  # a q-gram fits one 64-bit word
_FOLD = bytes(32 if x in b"\t\n\v\f\r" else x for x in bytes(range(256)).lower())
_EDIT = 1 << 32
_FOUND = "array<struct<item_id: long, start: long, end: long, edits: long>>"
#: Bytes of benchmark text searched for in one pass over the documents.
_BLOCK_BYTES = 4 << 20


def _grams(data: bytes, q: int) -> np.ndarray:
    """The q-grams at all places, each as a number."""
    count = max(0, len(data) - q + 1)
    if q == 8:
        return np.ndarray((count,), "<u8", data, strides=(1,))
    return np.ndarray((count,), "<u8", data + bytes(8 - q), strides=(1,)) & np.uint64((1 << 8 * q) - 1)


def _q_for(size: int, edits: int) -> int:
    """The longest q-gram of which a passage keeps one unchanged, wherever its edits are."""
    return min(_LONGEST_Q, size // (edits + 1))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def align(passage: bytes, text: np.ndarray, width: int) -> tuple[int, int, int]:
    """Edits, start and end of the best match that begins in the first ``width`` places of the text.

    Each number holds edits in its upper half and the match's start in its
    lower half, so one minimum settles both.
    """
    ramp = np.arange(width) * _EDIT
    costs = np.arange(width)
    for j, byte in enumerate(passage):
        step = costs + (text[j : j + width] != byte) * _EDIT
        step[:-1] = np.minimum(step[:-1], costs[1:] + _EDIT)
        costs = np.minimum.accumulate(step - ramp) + ramp
    best = int(np.argmin(costs >> 32))
    return int(costs[best] >> 32), int(costs[best] & (_EDIT - 1)), len(passage) + best


class PassageIndex:
    """The q-grams of a set of passages that share one q."""

    def __init__(self, passages: list[tuple[int, bytes, int]], q: int):
        self.ids, self.passages, edits = zip(*passages, strict=True)
        self._q, self._edits = q, np.array(edits)
        sizes = np.array([len(x) for x in self.passages])
        self._needed = sizes + 1 - q - self._edits * q
        self._longest = int(sizes.max())
        grams = np.concatenate([_grams(x, q) for x in self.passages])
        counts = sizes - q + 1
        order = np.argsort(grams, kind="stable")
        self._passage = np.repeat(np.arange(len(sizes)), counts)[order]
        self._place = np.concatenate([np.arange(n) for n in counts])[order]
        self._grams, self._first, self._count = np.unique(grams[order], return_index=True, return_counts=True)
        self._seen = np.zeros(1 << 20, bool)
        self._seen[_slot(self._grams)] = True

    def _bands(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Passages and first diagonals of bands that share enough q-grams with the text."""
        grams = _grams(data, self._q)
        at = np.flatnonzero(self._seen[_slot(grams)])
        found = np.minimum(np.searchsorted(self._grams, grams[at]), len(self._grams) - 1)
        same = self._grams[found] == grams[at]
        at, found = at[same], found[same]
        if not len(at):
            return
        counts = self._count[found]
        entry = np.repeat(self._first[found] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        passage, place = self._passage[entry], self._place[entry]
        band = (np.repeat(at, counts) - place + self._longest) // (self._edits[passage] + 1) + 1
        span = len(data) + self._longest + 2  # more than there are bands
        upper = passage * span + band
        keys, shared = np.unique(np.concatenate([upper, upper - 1]), return_counts=True)
        for key in keys[shared >= self._needed[keys // span]].tolist():
            which, band = divmod(key, span)
            if len(np.unique(place[(upper == key) | (upper == key + 1)])) >= self._needed[which]:  # repeats count once
                yield which, (band - 1) * (int(self._edits[which]) + 1) - self._longest

    def find(self, data: bytes) -> dict[tuple[int, int], tuple[int, int]]:
        """Edits and start of each match of the passages in folded text, by item and end."""
        found = {}
        for which, diagonal in self._bands(data):
            passage, edits, item = self.passages[which], int(self._edits[which]), self.ids[which]
            begin, width = diagonal - edits, 4 * edits + 2  # the band, and as far as edits lead out of it
            if (exact := data.find(passage, max(0, begin), begin + width + len(passage))) >= 0:
                found[item, exact + len(passage)] = (0, exact)
                continue
            region = np.full(width + len(passage), -1)  # what lies outside the text matches nothing
            inside = np.frombuffer(data[max(0, begin) : begin + len(region)], np.uint8)
            region[max(0, -begin) : max(0, -begin) + len(inside)] = inside
            cost, start, end = align(passage, region, width)
            if cost <= edits:
                found.setdefault((item, min(begin + end, len(data))), (cost, max(0, begin + start)))
        return found


@cache
def _indexes(passages: tuple[tuple[int, str], ...], edit_share: float) -> list[PassageIndex]:
    by_q: dict[int, list[tuple[int, bytes, int]]] = {}
    for item, text in passages:
        folded = text.encode().translate(_FOLD)
        edits = int(edit_share * len(folded))
        if folded:
            by_q.setdefault(_q_for(len(folded), edits), []).append((item, folded, edits))
    return [PassageIndex(some, q) for q, some in sorted(by_q.items())]


def find(text: str, indexes: list[PassageIndex]) -> list[dict[str, int]]:
    """Matches of all passages in the text, each with its edits in bytes and its place in characters."""
    raw = text.encode()
    data = raw.translate(_FOLD)
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for index in indexes:
        for match, how in index.find(data).items():
            found[match] = min(how, found.get(match, how))
    return [
        {"item_id": item, "start": len(raw[:start].decode(errors="ignore")), "end": len(raw[:end].decode(errors="ignore")), "edits": cost}
        for (item, end), (cost, start) in sorted(found.items(), key=lambda match: ((match[0][0] is None, match[0][0] or 0), match[0][1]))
    ]


def _blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    block, held = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").distinct().orderBy("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        held += len(row.text)
        if held >= _BLOCK_BYTES:
            yield tuple(block)
            block, held = [], 0
    if block:
        yield tuple(block)


def _search(block: Broadcast, edit_share: float) -> Callable[[Column], Column]:
    kind = pa.list_(pa.struct([(x, pa.int64()) for x in ("item_id", "start", "end", "edits")]))

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexes = _indexes(block.value, edit_share)
        for texts in batches:
            yield pa.array([find(x or "", indexes) for x in texts.to_pylist()], kind)

    return F.arrow_udf(search, _FOUND)


def passages_in(text: Column, benchmark: DataFrame, edit_share: float = 0.1) -> Column:
    """An array of the benchmark passages that a text holds: item_id, start, end, edits.

    A passage counts if at most ``edit_share`` of its bytes are edited.
    Null text holds none, and neither does an empty benchmark find any.
    """
    context = benchmark.sparkSession.sparkContext
    searches = [_search(context.broadcast(block), edit_share)(text) for block in _blocks(benchmark)]
    return F.concat(F.array().cast(_FOUND), *searches)


def without_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns as they are."""
    return docs.where(F.size(passages_in(F.col("text"), benchmark, edit_share)) == 0)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every occurrence of a benchmark passage in a document: doc_id, item_id, place and number of edits."""
    found = passages_in(F.col("text"), read(spark, base_dir, "benchmark"))
    return read(spark, base_dir, "documents").select("doc_id", F.inline(found))

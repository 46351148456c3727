"""SentencePiece encoding that shares the forward pass between words.

Distinct words are sorted, which lists them as a depth-first walk of their
trie, and a Viterbi pass keeps one entry per prefix: the last piece of the
prefix's best segmentation and where that piece begins. The next word
keeps the entries of the prefix it has in common with the last one.

In a vocabulary built by merging, pieces may follow each other only if
merging their joint text yields just these two. Every prefix then has a
single admissible last piece, and following them back gives exactly the
segmentation that merging the whole word gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.tables import read, tokenizer_file

_MARK = "▁"  # stands for a space
_WORD = re.compile(f"{_MARK}*[^{_MARK}\n]+|{_MARK}+|\n")
_TEXTS_AT_ONCE = 500


class PieceTrie:
    """Encoder and decoder of one SentencePiece merge model with byte fallback."""

    def __init__(self, path: str, limit: int = 100_000):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        model = self._model
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(pieces))]
        self._ids = {piece: i for i, (piece, out) in enumerate(zip(pieces, special, strict=True)) if not out}
        if any("\n" in piece or _MARK in piece.lstrip(_MARK) for piece in self._ids):
            raise ValueError("the vocabulary has pieces that run from one word into the next")
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        sizes: dict[str, set[int]] = {}
        for piece in self._ids:
            sizes.setdefault(piece[-2:], {1}).add(len(piece))
        self._sizes = {tail: sorted(found) for tail, found in sizes.items()}  # of pieces by their last two characters
        self._bytes = {int(piece[3:-1], 16): i for i, piece in enumerate(pieces) if model.is_byte(i)}
        self._text = [piece.replace(_MARK, " ").encode() if piece in self._ids else b"" for piece in pieces]
        for byte, i in self._bytes.items():
            self._text[i] = bytes([byte])
        self._encoded: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._limit = limit
        self._joined: dict[str, tuple[str, str] | None] = {}  # at most one entry per piece
        self._follows = lru_cache(maxsize=1 << 16)(self._follows)

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, until none is in the vocabulary."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            if (best := max(scores)) == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts that merging joins last to form the piece; None if it does not, or not in order of score."""
        if piece not in self._joined:
            parts, worst, halves = list(piece), np.inf, None
            while len(parts) > 1:
                scores = [self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
                best = max(scores)
                if best == -np.inf or best > worst:
                    break
                at, worst = scores.index(best), best
                if len(parts) == 2:
                    halves = parts[0], parts[1]
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._joined[piece] = halves
        return self._joined[piece]

    def _follows(self, before: str, piece: str) -> bool:
        """Whether merging the joint text yields just these two.

        It does unless a merge across their border comes before those that
        use up the parts beside it. These pairs of parts are visited from
        the last to the first.
        """
        if not before:
            return self._merged(piece) == [piece]
        scores, left, right = self._scores, before, piece
        left_used = right_used = -np.inf  # scores of the merges that use up the two parts
        while True:
            across = scores.get(left + right)
            if across is not None and across > left_used and across >= right_used:  # of equals the leftmost goes first
                return False
            if len(left) == 1 and len(right) == 1:
                return True
            undo_left = len(right) == 1 or (len(left) > 1 and scores[left] < scores[right])
            halves = self._halves(left if undo_left else right)
            if halves is None:
                return self._merged(before + piece) == [before, piece]
            if undo_left:
                left_used, left = scores[left], halves[1]
            else:
                right_used, right = scores[right], halves[0]

    def segmented(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each word with its pieces; neighbours in sorted order share the work on their common prefix."""
        ids, sizes, follows = self._ids, self._sizes, self._follows
        last: list[str] = [""]  # by prefix length
        previous = ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(previous, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for size in sizes.get(word[max(0, end - 2) : end], (1,)):
                    if size <= end:
                        piece = word[end - size : end]
                        if (piece in ids or size == 1) and follows(last[end - size], piece):
                            last.append(piece)
                            break
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            yield word, pieces[::-1]
            previous = word

    def _piece_ids(self, piece: str) -> list[int]:
        return [self._ids[piece]] if piece in self._ids else [self._bytes[byte] for byte in piece.encode()]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self._encoded) > self._limit:
            self._encoded, self._older = {}, self._encoded
        split = [_WORD.findall(self._model.normalize(text)) if text else [] for text in texts]
        unseen = []
        for word in set().union(*split).difference(self._encoded):
            if (known := self._older.get(word)) is None:
                unseen.append(word)
            else:
                self._encoded[word] = known
        for word, pieces in self.segmented(unseen):
            self._encoded[word] = np.array([i for piece in pieces for i in self._piece_ids(piece)], "<i4").tobytes()
        return [b"".join(map(self._encoded.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        return b"".join(map(self._text.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


@cache
def _trie(path: str) -> PieceTrie:
    return PieceTrie(path)


def _lists(ids: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), "<i4"))


def encoded(text: Column, model: str) -> Column:
    """The piece ids of each whole text; null and empty texts have none."""

    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [text or "" for text in texts.to_pylist()]
            found = [x for at in range(0, len(rows), _TEXTS_AT_ONCE) for x in _trie(model).encode(rows[at : at + _TEXTS_AT_ONCE])]
            yield _lists(found)

    return F.arrow_udf(ids, "array<int>")(text)


def decoded(ids: Column, model: str) -> Column:
    """The text that piece ids stand for; null stays null."""

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array([_trie(model).decode(x.as_py()) if x.is_valid else None for x in lists], pa.string())

    return F.arrow_udf(texts, "string")(ids)


def with_piece_ids(docs: DataFrame, model: str) -> DataFrame:
    """The documents with their ids in a column ``ids``, which replaces one of that name."""
    return docs.withColumn("ids", encoded(F.col("text"), model))


def checked(text: Column, model: str) -> Column:
    """The piece ids of each text, and in round_trip whether decoding them gives the text back.

    Both take one pass. A text's own U+2581 characters decode to spaces, as
    they stand for them.
    """

    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = _trie(model)
        for batch in batches:
            rows = [text or "" for text in batch.to_pylist()]
            parts, same = [], []
            for at in range(0, len(rows), _TEXTS_AT_ONCE):
                some = rows[at : at + _TEXTS_AT_ONCE]
                parts += trie.encode(some)
                for text, ids in zip(some, parts[at:], strict=True):
                    same.append(trie.decode(np.frombuffer(ids, "<i4").tolist()) == text.replace(_MARK, " "))
            yield pa.StructArray.from_arrays([_lists(parts), pa.array(same, pa.bool_())], ["ids", "round_trip"])

    return F.arrow_udf(coded, "struct<ids: array<int>, round_trip: boolean>")(text)


def document_pieces(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    docs = read(spark, base_dir, "documents").select("doc_id", checked(F.col("text"), model).alias("coded"))
    return docs.select("doc_id", F.size("coded.ids").cast("long").alias("n_pieces"), "coded.round_trip", "coded.ids")

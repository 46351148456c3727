"""Byte-level BPE encoding that asks the tokenizer once per distinct word.

A pre-token of a byte-level vocabulary never runs from a visible
character into white space, so a text may be cut before any white space
and the parts encoded on their own. Words repeat, so each worker keeps
what it has learnt and sends the tokenizer only words it has not seen,
many at a time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import cache
from typing import Any

import numpy as np

#: Unicode white space, as the tokenizer's own split pattern sees it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PLAIN_WORD = re.compile(f"\n?[^{WHITE}]+")
_PART = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


@cache
def load(path: str):
    """The tokenizer and, by id, the number of text bytes of each token."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, i in vocabulary.items():
        widths[i] = len(token)
    return tokenizer, widths


class WordCache:
    """Encoded words of one worker.

    ``value`` turns a word's ids into what is kept for it; values of words
    that follow each other are added. The cache holds
    two generations of ``limit`` words, so rare words leave and recurring
    ones stay; words given to ``keep`` never leave.
    """

    def __init__(self, path: str, value: Callable[[np.ndarray], Any], limit: int = 500_000):
        self._tokenizer, self._widths = load(path)
        self._value, self._limit = value, limit
        self._known: dict[str, Any] = {}
        self._recent: dict[str, Any] = {}
        self._older: dict[str, Any] = {}
        self._parts: dict[str, Any] = {}
        self.line_break, *marks = (value(np.array(self._tokenizer.encode(x, add_special_tokens=False).ids, "<u4")) for x in "\n,.")
        self._marks = dict(zip(",.", marks, strict=True))

    def keep(self, known: dict[str, Any]) -> None:
        """Take over words whose values are known already."""
        if known is not self._known:
            self._known = known
            self._recent.update(known)

    def values(self, text: str) -> Iterable[Any]:
        """The values whose sequence encodes a line break and then the text.

        The line break lets the first word, which has no space before it,
        share the cache; callers take ``line_break`` off again.
        """
        words = ("\n" + text).replace("\n", " \n").split(" ")[1:]
        if len(self._recent) > self._limit + len(self._known):
            self._recent, self._older = dict(self._known), self._recent
        new = set(words).difference(self._recent)
        if new and not self._learn(new):
            return self._by_parts(text)
        return map(self._recent.__getitem__, words)

    def _learn(self, words: set[str]) -> bool:
        """Add words to the cache; false if white space repeats, as it then belongs together."""
        unseen, ended = [], []
        for word in words:
            if (kept := self._older.get(word)) is not None:
                self._recent[word] = kept
            elif word[-1:] in self._marks and "A" <= word[-2:-1] < "\u0250" and word[-2].isalpha():
                ended.append(word)
            else:
                unseen.append(word)
        if not all(map(_PLAIN_WORD.fullmatch, unseen)):
            return False
        for at in range(0, len(unseen), 100):
            some = unseen[at : at + 100]
            marked = [word if word[0] == "\n" else " " + word for word in some]
            ids = np.array(self._tokenizer.encode_batch_fast(["".join(marked)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.cumsum([len(word.encode()) for word in marked])
            cuts = np.searchsorted(np.cumsum(self._widths[ids]), ends) + 1
            begin = 0
            for word, end in zip(some, cuts.tolist(), strict=True):
                self._recent[word] = self._value(ids[begin:end])
                begin = end
        if ended:  # a comma or full stop after a letter is a pre-token of its own
            if not self._learn({word[:-1] for word in ended}.difference(self._recent)):
                return False
            for word in ended:
                self._recent[word] = self._recent[word[:-1]] + self._marks[word[-1]]
        return True

    def learnt(self, words: Iterable[str]) -> dict[str, Any]:
        """The values of those words that are plain: no white space but one line break before them."""
        plain = {word for word in words if _PLAIN_WORD.fullmatch(word)}
        self._learn(plain)
        return {word: self._recent[word] for word in plain}

    def _by_parts(self, text: str) -> list[Any]:
        """The same for any white space: each run of it is encoded with the word it leads."""
        parts = _PART.findall(text)
        if len(self._parts) > self._limit:
            self._parts = {}
        if new := list(set(parts).difference(self._parts)):
            for part, encoded in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
                self._parts[part] = self._value(np.array(encoded.ids, "<u4"))
        return [self.line_break, *map(self._parts.__getitem__, parts)]


@cache
def worker_cache(path: str, value: Callable[[np.ndarray], Any]) -> WordCache:
    """The cache that all tasks of a Python worker share."""
    return WordCache(path, value)

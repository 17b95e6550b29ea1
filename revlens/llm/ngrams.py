"""Hashed character n-grams of many texts at once, as flat numpy arrays.

A batch of texts becomes one array of code points.  N-grams are then rolling
hashes over that array, so the cost per character is a few vector operations and no
Python code runs per word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np

CHUNK_CHARS = 500_000


def slices(texts: Sequence[str], max_chars: int = CHUNK_CHARS, max_texts: int = 1000) -> Iterator[slice]:
    """Consecutive slices of about ``max_chars`` characters; a longer text stands alone."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if i > start and (held + len(text) > max_chars or i - start == max_texts):
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points in one array, and the index of the text that each belongs to."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.fromiter(map(len, texts), np.int64, len(texts)))
    return codes, owner


class LetterTable:
    """Maps code points outside words to 0, so that 0 marks a word's two ends."""

    #: No letter or digit lies beyond.
    SIZE = 0x32400

    def __init__(self, keep=str.isalnum):
        self.inside = np.fromiter((keep(chr(i)) for i in range(self.SIZE)), bool, self.SIZE)

    def words_only(self, codes: np.ndarray) -> np.ndarray:
        return np.where(self.inside[np.minimum(codes, self.SIZE - 1)], codes, 0).astype(np.uint32)


def word_ngrams(words: np.ndarray, owner: np.ndarray, sizes: Sequence[int], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets (``bits`` wide) of every n-gram inside a word, and the owner of each.

    ``words`` is what ``LetterTable.words_only`` returns.  The zeros around a word count
    as its first and last character; no n-gram reaches across them or into another text.
    """
    buckets, owners = [np.zeros(0, np.uint32)], [np.zeros(0, np.int32)]
    h, inner = words * np.uint32(0x9E3779B1), np.ones(len(words), bool)
    for n in range(2, min(max(sizes), len(words)) + 1):
        last = len(words) - n + 1
        if n > 2:
            inner = inner[:last] & (words[n - 2 : n - 2 + last] != 0)
        h = (h[:last] ^ (h[:last] >> np.uint32(15)) ^ words[n - 1 :]) * np.uint32(0x85EBCA6B)
        if n in sizes:
            whole = inner[:last] & (owner[:last] == owner[n - 1 :]) & ((words[:last] | words[n - 1 :]) != 0)
            found = h[whole]
            buckets.append((found ^ (found >> np.uint32(13))) * np.uint32(0xC2B2AE35) >> np.uint32(32 - bits))
            owners.append(owner[:last][whole])
    return np.concatenate(buckets), np.concatenate(owners)


class WordMemory:
    """Remembers the row of numbers that ``compute`` gives for each word.

    Texts repeat their words, so most rows come from the memory.  It starts afresh once it
    holds ``limit`` words, which bounds what a task keeps.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = 400_000):
        self.compute, self.limit = compute, limit
        self.clear()

    def clear(self) -> None:
        self.index: defaultdict[str, int] = defaultdict()
        self.index.default_factory = self.index.__len__
        self.known, self.table = 0, None

    def rows(self, words: list[str]) -> np.ndarray:
        if len(self.index) > self.limit:
            self.clear()
        places = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        if len(self.index) > self.known or self.table is None:
            new = self.compute(list(islice(self.index, self.known, None)))
            if self.table is None or len(self.table) < len(self.index):
                grown = np.zeros((2 * len(self.index), *new.shape[1:]), new.dtype)
                grown[: self.known] = 0 if self.table is None else self.table[: self.known]
                self.table = grown
            self.table[self.known : len(self.index)] = new
            self.known = len(self.index)
        return self.table[places]


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges ``starts[i] ... starts[i] + lengths[i] - 1``, one after the other."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(lengths.sum())

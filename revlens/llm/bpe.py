"""Byte-level BPE encoding and decoding from a tokenizer file, with a segment tree per piece.

A piece of text starts as its bytes.  Of all adjacent pairs that have a merge rule, the one with the lowest
rank, and of equal ones the leftmost, is merged, again and again.  A segment tree over the pairs
keeps the next merge at its root.  A merge changes three leaves, so it costs a number of steps that
grows with the logarithm of the piece's length, and even one endless word is no trouble.

The trees of many pieces lie side by side in numpy arrays and take their merges together.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.ngrams import expand, slices
from revlens.llm.tokens import PieceEncoder

#: How GPT-2 splits text into pieces; no merge reaches across them.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable ones for themselves, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairTokenizer:
    """Encodes and decodes with the vocabulary, merges and special tokens of a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, letters = stored["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.byte_ids = np.array([vocabulary[c] for c in letters])
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        self.width = max(vocabulary.values()) + 1
        pairs = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges])
        self.pieces = PieceEncoder(self.merge, limit=250_000)

        byte_of = {c: b for b, c in enumerate(letters)}
        tokens = {i: bytes(byte_of[c] for c in t) for t, i in vocabulary.items()} | {i: t.encode() for t, i in self.special.items()}
        self.token_bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge rule, or ``NONE``; a negative id has none."""
        pairs = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pairs) & (left >= 0) & (right >= 0), self.ranks[at], NONE)

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has."""
        raw = [p.encode("utf-8", "replace") for p in pieces]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        leaves = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        left = np.ones(len(symbols), bool)
        for width in np.unique(leaves).tolist():
            same, rows = np.flatnonzero(leaves == width), max(1, (1 << 18) // width)  # bounds the memory of their trees
            for some in np.split(same, range(rows, len(same), rows)):
                self.merge_alike(symbols, left, starts[some], sizes[some], width)
        kept = np.concatenate([[0], np.cumsum(left)])
        return symbols[left], kept[starts + sizes] - kept[starts]

    def merge_alike(self, symbols: np.ndarray, left: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> None:
        """Merge pieces of at most ``width`` (a power of two) bytes in place; ``left`` loses what is merged away."""
        count, places = len(starts), np.arange(width)
        ids = np.full((count, width + 1), -1)
        inside = places < sizes[:, None]
        ids[:, :width][inside] = symbols[expand(starts, sizes)]
        following = np.minimum(places + 1, width) + np.zeros((count, 1), np.int64)
        before = places - 1 + np.zeros((count, 1), np.int64)
        # node i has the children 2i and 2i + 1; a leaf holds rank * width + place of the pair that starts there
        tree = np.full((count, 2 * width), NONE)

        def keys(left_ids, right_ids, place):
            rank = self.ranks_of(left_ids, right_ids)
            return np.where(rank == NONE, NONE, np.minimum(rank, NONE // (2 * width)) * width + place)

        tree[:, width:] = keys(ids[:, :width], ids[:, 1:], places)
        level = width
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        row = np.flatnonzero(tree[:, 1] != NONE)
        while len(row):
            rank, place = np.divmod(tree[row, 1], width)
            gone = following[row, place]
            after = following[row, gone]
            ids[row, place], ids[row, gone] = self.merged[rank], -1
            following[row, place] = after
            inner = after < width
            before[row[inner], after[inner]] = place[inner]
            previous = before[row, place]
            tree[row, width + gone] = NONE
            tree[row, width + place] = keys(ids[row, place], ids[row, after], place)
            first = previous >= 0
            tree[row[first], width + previous[first]] = keys(ids[row[first], previous[first]], ids[row[first], place[first]], previous[first])
            nodes, rows = np.stack([gone, place, np.where(first, previous, place)], axis=1) + width, row[:, None]
            for _ in range(width.bit_length() - 1):
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            row = row[tree[row, 1] != NONE]
        flat = expand(starts, sizes)
        symbols[flat] = ids[:, :width][inside]
        left[flat] = ids[:, :width][inside] >= 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; a special token's own text becomes that token."""
        pieces, counts, special = [], [], []
        for text in texts:
            before = len(pieces)
            for i, part in enumerate(self.split_special.split(text) if self.split_special else [text]):
                if i % 2:
                    special.append((len(pieces), self.special[part]))
                    pieces.append("")
                else:
                    pieces.extend(PIECES.findall(part))
            counts.append(len(pieces) - before)
        ids, lengths = self.pieces(pieces)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        if special:
            at, values = np.array(special).T
            ids = np.insert(ids, ends[at], values)
            lengths[at] = 1
            ends = np.concatenate([[0], np.cumsum(lengths)])
        return np.split(ids, ends[np.cumsum(counts)][:-1]) if texts else []

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included; broken UTF-8 becomes U+FFFD, unknown ids nothing."""
        known = self.token_bytes
        return b"".join([known[i] for i in ids.tolist() if 0 <= i < len(known)]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def byte_pair_tokenizer(path: str) -> BytePairTokenizer:
    """One tokenizer for all tasks that a Python worker runs, with the pieces it has seen."""
    return BytePairTokenizer(path)


def encode(text: Column, tokenizer_path: str) -> Column:
    """Token ids of ``text`` by byte-level BPE; a null text counts as empty.  The file must exist on every executor."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = byte_pair_tokenizer(tokenizer_path)
        for texts in batches:
            texts = [t or "" for t in texts]
            yield pd.Series([ids for part in slices(texts) for ids in tokenizer.encode(texts[part])], dtype=object)

    return F.pandas_udf(run, "array<int>")(text)


def decode(ids: Column, tokenizer_path: str) -> Column:
    """The text of token ids; null counts as no ids."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = byte_pair_tokenizer(tokenizer_path)
        for lists in batches:
            yield pd.Series([tokenizer.decode(np.asarray(x)) if x is not None else "" for x in lists], dtype=object)

    return F.pandas_udf(run, "string")(ids)


def round_trip(docs: DataFrame, tokenizer_path: str, rows: int = 100) -> DataFrame:
    """``doc_id``, the token ``ids`` of ``text`` and the text ``decoded`` from them, for every row.

    Works on ``rows`` texts at a time, so long texts do not pile up in a task.  A null text counts as empty;
    repeated rows come back as often as they came; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_pair_tokenizer(tokenizer_path)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                some = batch.slice(start, rows)
                ids = tokenizer.encode([t or "" for t in some.column(1).to_pylist()])
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]).astype(np.int32), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([some.column(0), lists, pa.array(map(tokenizer.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")

"""Pack tokenized documents into training sequences, in order and with little padding.

The documents of a partition form one stream of tokens.  Where to cut it into sequences is chosen
by dynamic programming over all places where a cut does little harm: ends of documents, then ends of
sentences, then, inside long runs without either, every few tokens.  The cost of a way to cut is its
padding plus a penalty for each sequence and for each document or sentence cut apart.

The best way to reach a place comes from the cheapest place at most one sequence before it.
A monotone queue keeps that window's minimum, so the work grows with the length of the stream only.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.ngrams import slices
from revlens.llm.tokens import PieceEncoder

END = 2
#: In padding tokens: one more sequence, a document cut between sentences, a sentence cut apart.
SEQUENCE_COST, DOCUMENT_CUT, SENTENCE_CUT = 256, 1, 16
#: Of so many tokens, only the last sentence end is a place to cut, or the first token if there is none.
STRIDE = 32
#: Tokens that are planned at once, so that a task's memory does not grow with its partition.
WINDOW_TOKENS = 1 << 20


def choose_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> np.ndarray:
    """The places (ascending, the last one the end of the stream) at which the sequences end.

    A sequence of n <= ``size`` tokens is padded to ``size``, unless n is a power of two.  No two
    places next to each other, nor 0 and the first, may be more than ``size`` apart.
    """
    places = np.concatenate([[0], places])
    at, penalty = places.tolist(), [0, *penalties.tolist()]
    # for each place, the places a power of two before it
    unpadded: dict[int, list[int]] = {}
    for bit in range(size.bit_length()):
        before = places - (1 << bit)
        there = np.minimum(np.searchsorted(places, before), len(places) - 1)
        for i in np.flatnonzero((places[there] == before) & (1 << bit <= size)).tolist():
            unpadded.setdefault(i, []).append(int(there[i]))
    # cost[i]: of the best way to cut the stream up to place i; queue: (cost + place, number), rising
    cost, back, queue = [0.0] * len(at), [0] * len(at), deque([(0, 0)])
    for i in range(1, len(at)):
        here = at[i]
        while here - at[queue[0][1]] > size:
            queue.popleft()
        best, start = queue[0]
        best += size - here
        for j in unpadded.get(i, ()):
            if cost[j] < best:
                best, start = cost[j], j
        cost[i], back[i] = best + SEQUENCE_COST + penalty[i], start
        entry = cost[i] + here
        while queue and queue[-1][0] >= entry:
            queue.pop()
        queue.append((entry, i))
    cuts, i = [], len(at) - 1
    while i:
        cuts.append(at[i])
        i = back[i]
    return np.array(cuts[::-1], np.int64)


def cut_places(ids: np.ndarray, document_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, and the penalty of each place."""
    sentences = np.flatnonzero(np.isin(ids, sentence_ends)) + 1
    sentences = sentences[np.diff(sentences // STRIDE, append=-1) != 0]
    filled = np.zeros(len(ids) // STRIDE + 1, bool)
    filled[sentences // STRIDE] = filled[document_ends // STRIDE] = True
    inside = np.flatnonzero(~filled) * STRIDE
    penalty = np.full(len(ids) + 1, -1, np.int16)
    for places, cost in ((inside, SENTENCE_CUT), (sentences, DOCUMENT_CUT), (document_ends, 0)):
        penalty[places] = cost
    places = np.flatnonzero(penalty >= 0)
    places = places[places > 0]
    return places, penalty[places]


def lower_case(text: str, special: Iterable[str] = ()) -> str:
    """The text in lower case where a tokenizer that composes (NFC), then lowers each letter sees no difference.

    Such a tokenizer ignores case, and fewer pieces differ without it.  Only its ``special`` tokens are
    matched as they are written, so a text stays as it is if lower case would make or break one.
    """
    lowered = text.lower()
    # Python lowers these two letters by their neighbours or to two characters
    same = "Σ" not in text and "İ" not in text and is_normalized("NFC", lowered)
    same = same and all(lowered.count(token) == text.count(token) for token in special)
    return lowered if same else text


class WordTokenizer:
    """Ids by a tokenizer file whose tokens never reach across white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = PieceEncoder(self.encode)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.sentence_ends = np.array(sorted(i for t, i in vocabulary.items() if t.removesuffix("</w>") and set(t.removesuffix("</w>")) <= set(".!?")))

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, lengths.sum()), lengths

    def documents(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each closed by ``END``, and their numbers."""
        split = [lower_case(t, self.special).replace("\n", " ").split(" ") for t in texts]
        ids, lengths = self.pieces([piece for pieces in split for piece in pieces])
        counts = np.add.reduceat(lengths, np.cumsum([0, *map(len, split[:-1])])) if split else np.zeros(0, np.int64)
        return np.insert(ids, np.cumsum(counts), END), counts + 1


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, with the pieces it has seen."""
    return WordTokenizer(path)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 4096) -> DataFrame:
    """Pieces of documents, each in its place of a sequence of at most ``size`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null text counts as empty, and an
    empty document is its end token alone.  Documents are packed in the order of ``doc_id``, null
    first; repeated rows are packed as often as they come, in the order read.  A document longer than a sequence
    spans several.  The result has, per piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``ids`` (the tokens, four bytes each, lowest byte first), ``doc_tokens``, ``sequence_id`` and ``offset`` (its
    first token's place there).  Sequences have no gaps; all but few are full or nearly full.  An empty table gives an
    empty result.  ``tokenizer_path`` must exist on every executor.  A ``size`` below 64 is an error.
    """
    if size < 64:
        raise ValueError(f"sequences need at least 64 tokens, not {size}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 32
        # documents not packed yet: id, tokens of the whole document, tokens already packed
        waiting, tokens, held = deque(), [], 0

        def pieces(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, held, tokens
            ids = np.concatenate(tokens).astype("<i4") if tokens else np.zeros(0, "<i4")
            if not len(ids):
                return
            ends = np.cumsum([total - done for _, total, done in waiting])
            cuts = choose_cuts(*cut_places(ids, ends, tokenizer.sentence_ends), size)
            if not last:
                # the last few sequences are planned again with what follows
                cuts = cuts[: max(1, len(cuts) - 8)]
            stop = int(cuts[-1])
            bounds = np.union1d(cuts, ends[ends < stop])
            rows, begin, sequence_begin, cut = [], 0, 0, 0
            for end in bounds.tolist():
                doc_id, total, done = waiting[0]
                some = ids[begin:end]
                rows.append((doc_id, done, len(some), some.tobytes(), total, sequence, begin - sequence_begin))
                done += len(some)
                waiting[0] = (doc_id, total, done)
                if done == total:
                    waiting.popleft()
                if end == cuts[cut]:
                    sequence, sequence_begin, cut = sequence + 1, end, cut + 1
                begin = end
            tokens, held = [ids[stop:]], len(ids) - stop
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.binary() if i == 3 else pa.int64()) for i, column in enumerate(zip(*rows))],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for part in slices(texts):
                ids, counts = tokenizer.documents(texts[part])
                waiting.extend((doc_id, count, 0) for doc_id, count in zip(doc_ids[part], counts.tolist()))
                tokens.append(ids)
                held += len(ids)
                if held >= WINDOW_TOKENS:
                    yield from pieces(last=False)
        yield from pieces(last=True)

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("read"))
        .repartitionByRange("doc_id", "read")
        .sortWithinPartitions("doc_id", "read")
    )
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return ordered.select("doc_id", "text").mapInArrow(run, schema)

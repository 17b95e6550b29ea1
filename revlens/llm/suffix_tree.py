"""Language-model scores of texts from a probabilistic suffix tree, beside a word-frequency baseline.

A text is read byte by byte: its words in lower case, one blank between them and an end mark.  The tree's states
are contexts of up to a few bytes.  A longer context is kept only if the bytes after it are distributed
so differently from those after its longest kept suffix that this pays for the extra state.  Its distribution is smoothed with
that of the suffix.  Every byte is predicted by the longest kept context before it, so unseen words have a
probability too, made of their parts.

Nothing passes through the driver or is sent whole to a task.  Texts are dealt into blocks of bounded
size.  A block asks for what it contains only: its distinct words and byte sequences, which are few beside
its length.  Spark joins the requests of all blocks with the counts of the training texts and sends each block its answers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import cut_lineage

BLOCK_BYTES = 16_000_000
SLICE_BYTES = 2_000_000
#: Bytes of context at most.  A sequence, its context and the byte after it, must fit in a long.
DEPTH = 5
END = b"\n"
#: A context must raise the log probability of its training bytes by this much for each different byte after it.
LEAST_GAIN = 1.0
#: Weight of the shorter context, for each different byte after the longer one.
SMOOTHING = 2.0
REQUEST = "block int, word binary, sequence long, count long"


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, A-Z in lower case, and the end mark."""
    return [*(text or b"").lower().split(), END]


def sequences(texts: Sequence[list[bytes]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of all texts with the ``depth`` bytes before it, as one number, and the number of them in each text.

    The last byte is the lowest digit.  End marks stand before the beginning of a text.
    """
    pad = END * depth
    parts = [b" ".join(words[:-1]) + END for words in texts]
    data = np.frombuffer(b"".join(pad + part for part in parts), np.uint8).astype(np.int64)
    codes = data.copy()
    for back in range(1, depth + 1):
        codes[back:] |= data[:-back] << (8 * back)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    starts = np.cumsum(sizes + depth) - sizes - depth
    real = np.ones(len(codes), bool)
    for place in range(depth):
        real[starts + place] = False
    return codes[real], sizes


def in_slices(texts: pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[list[list[bytes]]]:
    """The words of consecutive texts, about ``size`` bytes together, so that working memory stays small."""
    some, held = [], 0
    for text in texts:
        text = text.as_py() or b""
        some.append(words_of(text))
        held += len(text)
        if held >= size:
            yield some
            some, held = [], 0
    if some:
        yield some


def requests(depth: int):
    """What a block contains: distinct words and sequences, with their counts in training texts."""

    def run(table: pa.Table) -> pa.Table:
        words, codes, counts = Counter(), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for learns in (True, False):
            texts = table.filter(pc.equal(table["learns"], learns))["text"]
            for some in in_slices(texts):
                for text in some:
                    if learns:
                        words.update(text)
                    else:
                        for word in text:
                            words.setdefault(word, 0)
                found, times = np.unique(sequences(some, depth)[0], return_counts=True)
                codes, place = np.unique(np.concatenate([codes, found]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, times * learns]), len(codes)).astype(np.int64)
        n, m = len(words), len(codes)
        columns = {
            "block": pa.array(np.full(n + m, table["block"][0].as_py(), np.int32)),
            "word": pa.chunked_array([pa.array(list(words), pa.binary()), pa.nulls(m, pa.binary())]),
            "sequence": pa.chunked_array([pa.nulls(n, pa.int64()), pa.array(codes)]),
            "count": pa.array(np.concatenate([np.fromiter(words.values(), np.int64, n), counts])),
        }
        return pa.table(columns)

    return run


def ending(length: int) -> Column:
    """The last ``length`` bytes of ``sequence``."""
    return F.col("sequence").bitwiseAND(F.lit((1 << 8 * length) - 1))


def byte_probabilities(counted: DataFrame, depth: int) -> DataFrame:
    """``sequence`` and ``p``, the probability of its last byte after the others, for each row of ``counted``.

    ``counted`` has each ``sequence`` once, with its ``count`` in training texts, which may be 0.  One level
    of the tree after another is built from the one before, shortest contexts first.
    """
    known = None
    for length in range(depth + 1):
        level = counted.groupBy(ending(length + 1).alias("sequence")).agg(F.sum("count").alias("count"))
        level = level.withColumn("context", F.shiftright("sequence", 8))
        if known is None:
            level = level.withColumn("shorter", F.lit(1 / 256))
        else:
            level = level.withColumn("ending", ending(length)).join(known.toDF("ending", "shorter"), "ending")
        # at most 256 different bytes follow a context
        after = Window.partitionBy("context")
        level = level.withColumn("total", F.sum("count").over(after)).withColumn("different", F.count_if(F.col("count") > 0).over(after))
        weight = SMOOTHING * F.col("different")
        own = F.when(F.col("total") > 0, (F.col("count") + weight * F.col("shorter")) / (F.col("total") + weight)).otherwise(F.col("shorter"))
        gain = F.sum(F.col("count") * F.log(F.col("own") / F.col("shorter"))).over(after)
        keep = (gain > LEAST_GAIN * F.col("different")) | F.lit(length == 0)
        level = level.withColumn("own", own).withColumn("keep", keep)
        known = level.select("sequence", F.when(F.col("keep"), F.col("own")).otherwise(F.col("shorter")).alias("p"))
    return known


def block_scores(depth: int):
    """Token counts and log probabilities of a block's texts, from the answers to its requests."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        for_words = answers.filter(pc.is_valid(answers["word"]))
        places = {word: i for i, word in enumerate(for_words["word"].to_pylist())}
        counts = for_words["answer"].to_numpy()
        frequencies = np.log10(counts + 0.5)
        for_bytes = answers.filter(pc.is_valid(answers["sequence"]))
        codes, p = for_bytes["sequence"].to_numpy(), for_bytes["answer"].to_numpy()
        order = np.argsort(codes)
        codes, p = codes[order], np.log10(p[order])
        del answers, for_words, for_bytes, order
        found = []
        for some in in_slices(texts["text"], SLICE_BYTES // 4):
            tokens = np.fromiter(map(len, some), np.int64, len(some))
            place = np.fromiter(map(places.__getitem__, chain.from_iterable(some)), np.int32, tokens.sum())
            starts = np.cumsum(tokens) - tokens
            known = np.add.reduceat((counts > 0)[place].astype(np.int64), starts)
            # looking up distinct sequences in their order is much faster than looking up each
            each, sizes = sequences(some, depth)
            distinct, place_of_each = np.unique(each, return_inverse=True)
            scores = np.add.reduceat(p[np.searchsorted(codes, distinct)][place_of_each], np.cumsum(sizes) - sizes)
            found.append((tokens, known, np.add.reduceat(frequencies[place], starts), scores))
        columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
        return pa.table([texts["id"], texts["learns"], *columns], ["id", "learns", "n_tokens", "n_known", "frequencies", "score"])

    return run


def text_scores(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text", depth: int = DEPTH) -> DataFrame:
    """Scores every text of ``docs`` with a model of those for which ``learns`` is true.

    Returns ``id_col``, ``learns``, ``n_tokens`` (words and the end), ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (log10 probability if tokens were independent, each as frequent as in training, plus a half) and ``score``
    (log10 probability by the suffix tree).  Words are split at ASCII white space and A-Z count as a-z; texts that differ in nothing
    else score alike.  A null or empty text is an end alone.  Repeated rows are scored, and learnt from, each time; a null ``learns``
    counts as false, and other columns are ignored.  If no text is learnt from, all bytes are equally likely.  An empty table gives an
    empty result.  Memory grows with the longest text, but not with their number.
    """
    if not 1 <= depth <= 6:
        raise ValueError(f"contexts have 1 to 6 bytes, not {depth}")
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = chosen.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(1 + size // BLOCK_BYTES)).cast("int"))
    asked = dealt.groupBy("block").applyInArrow(requests(depth), REQUEST)
    counted = cut_lineage(asked.groupBy("word", "sequence").agg(F.sum("count").alias("count"), F.collect_list("block").alias("blocks")))

    words = counted.where("word is not null")
    totals = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count_if(F.col("count") > 0).alias("different")).first()
    chances = byte_probabilities(counted.where("word is null").select("sequence", "count"), depth)
    answered = counted.where("word is null").join(chances, "sequence").select(F.lit(None).cast("binary").alias("word"), "sequence", F.col("p").alias("answer"), "blocks")
    answers = words.select("word", "sequence", F.col("count").cast("double").alias("answer"), "blocks").union(answered)
    answers = answers.select(F.explode("blocks").alias("block"), "word", "sequence", "answer")
    id_type = chosen.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, learns boolean, n_tokens long, n_known long, frequencies double, score double"
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(block_scores(depth), schema)
    share = float(np.log10(totals.tokens + 0.5 * (totals.different + 1)))
    return scored.select(
        F.col("id").alias(id_col),
        "learns",
        "n_tokens",
        "n_known",
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (F.col("frequencies") - F.col("n_tokens") * F.lit(share)).alias("base_score"),
        "score",
    )

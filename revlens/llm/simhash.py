"""SimHash fingerprints and near-duplicate groups of documents.

A fingerprint has 64 bits; a bit is set if most of a text's word shingles have it set in their
hash.  Texts with almost the same words get fingerprints that differ in few bits.

Two fingerprints that differ in at most three bits agree in at least five of their eight bytes.
The index lists fingerprints under the values of four bytes at a time.  Fourteen choices of four
positions are enough for every five positions to contain one of them whole, so each pair that
can link meets under some key, while unlike pairs almost never do.  Pairs that meet are
kept if they share at least five bytes, and then checked bit by bit.

Equal fingerprints are one entry of the index, however many texts have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.components import connected_components
from revlens.session import cut_lineage

#: Any five of eight byte positions contain exactly one of these fourteen sets of four.
BYTE_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
MAX_BITS = 3


def fingerprint(text: bytes, words: int) -> int:
    """The fingerprint of a UTF-8 text: A-Z in lower case, shingles of ``words`` words, XXH64 with seed 42.

    A text with fewer words is one shingle; a text without words has fingerprint 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        hashes = [xxhash.xxh64_intdigest(joined, 42)]
    else:
        ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
        starts = np.concatenate([[0], ends[:-words]])
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), (ends[words - 1 :] - 1).tolist())]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        some = np.array(hashes[i : i + 65536], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int, *more: str) -> DataFrame:
    """``id`` and ``fp`` (the 64 bits as a signed long) for every document, and ``more`` columns of longs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64)), *batch.columns[2:]], ["id", "fp", *more])

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"), *more)
    return chosen.mapInArrow(run, ", ".join(f"{name} long" for name in ("id", "fp", *more)))


def byte_at(fp: Column, position: int) -> Column:
    return F.shiftrightunsigned(fp, 8 * position).bitwiseAND(F.lit(255))


def links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of different values of ``fp`` that differ in at most ``max_bits`` (three at most) bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the byte index finds pairs up to {MAX_BITS} bits apart, not {max_bits}")
    fp = F.col("fp")
    keys = [F.struct(F.lit(i).alias("bytes"), sum((F.shiftleft(byte_at(fp, p), 8 * k) for k, p in enumerate(chosen)), F.lit(0)).alias("value")) for i, chosen in enumerate(BYTE_SETS)]
    index = fps.select("fp").distinct().select("fp", F.explode(F.array(*keys)).alias("key")).select("fp", "key.*")
    left, right = index.withColumnRenamed("fp", "a"), index.withColumnRenamed("fp", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum(((byte_at(differing, p) == 0).cast("int") for p in range(8)), F.lit(0))
    met = left.join(right, (left.bytes == right.bytes) & (left.value == right.value) & (F.col("a") < F.col("b")) & (shared >= 8 - max_bits) & (F.bit_count(differing) <= max_bits))
    return met.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; ``component_id``
    is the smallest id that a document reaches over links, its own included.  Null texts
    count as empty, and texts without words all have fingerprint 0 and link like others.  Repeated
    rows come back as often as they came.  Null ids are kept and never name a component, which is
    null only if no member has an id.  An empty table gives an empty result; other columns are ignored.
    """
    fps = cut_lineage(fingerprints(docs, id_col, text_col, words))
    least = fps.groupBy("fp").agg(F.min("id").alias("least"))
    roots = connected_components(links(fps, max_bits))
    linked = least.join(roots, least.fp == roots.node, "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    named = linked.join(linked.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fp", "component_id")
    return fps.join(named, "fp").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One whole row of each near-duplicate group: the one with the smallest id, null last.

    Groups are those of ``near_duplicates``, told apart by their fingerprints, so ids may be null or repeat.
    Among rows with one id, a hash of all columns decides, alike in every run.
    """
    # xxhash64 does not take maps
    hashed = [F.to_json(F.struct(f.name)) if "map<" in f.dataType.simpleString() else F.col(f.name) for f in docs.schema]
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(*hashed).alias("row_hash"))
    fps = cut_lineage(fingerprints(rows, "id", "text", words, "row_hash"))
    key = F.struct("id", "row_hash").alias("key")
    first = fps.groupBy("fp").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), key)).alias("first"))
    roots = connected_components(links(fps, max_bits))
    linked = first.join(roots, first.fp == roots.node, "left")
    kept = linked.groupBy(F.coalesce("root", "fp").alias("root")).agg(F.min("first").alias("first")).select("first.key")
    return rows.select("row", key).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")

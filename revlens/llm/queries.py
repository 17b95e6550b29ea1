"""The jobs of this package over whole tables, each ``job(spark, data_dir)``.

They read ``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations`` from ``data_dir``
and run the operators with the parameters meant for production.  Classifiers learn from one part of the
labelled documents; ``held_out`` marks the others, on which their accuracy can be measured.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import approximate_search, bpe, chat, clustering, exact_search, hard_negatives, html_text, language, packing, quality, simhash, suffix_tree, toxicity
from revlens.llm.samples import labelled_texts
from revlens.llm.vector_blocks import usable
from revlens.sources.tables import table_path

#: Labelled documents that each classifier learns from, at most.
TRAINING_TEXTS = 4000
TOXIC_FROM, GOOD_FROM = 0.5, 0.7


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def remainder(parts: int) -> Column:
    """Deals documents into ``parts`` parts by their id, alike in every run."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = read(spark, data_dir, "labels").where(remainder(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    sample = labelled_texts(docs, labels, TRAINING_TEXTS)
    return toxicity.train(sample.text.tolist(), sample.label.tolist())


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.QualityModel:
    labels = read(spark, data_dir, "labels").where(remainder(4) != 2).select("doc_id", F.col("quality").alias("label"))
    sample = labelled_texts(docs, labels, TRAINING_TEXTS)
    return quality.train(sample.text.tolist(), sample.label.tolist())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, from 0 to 1, and whether that is toxic enough to reject it."""
    docs = read(spark, data_dir, "documents")
    score = toxicity.toxicity(toxicity_model(spark, docs, data_dir), F.col("text"))
    scored = docs.select("doc_id", F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    vectors = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return exact_search.exact_top_k(vectors, vectors.where("id % 100 = 0"), 10)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    docs = read(spark, data_dir, "documents")
    packed = packing.pack_documents(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, as its text tells."""
    docs = read(spark, data_dir, "documents")
    labels = docs.where(remainder(4) != 2).select("doc_id", F.col("lang").alias("label"))
    sample = labelled_texts(docs, labels, TRAINING_TEXTS)
    model = language.train(sample.text.fillna("").tolist(), sample.label.tolist())
    found = docs.select("doc_id", F.coalesce(remainder(4) == 2, F.lit(False)).alias("held_out"), language.language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"), words=3, max_bits=3)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = bpe.round_trip(read(spark, data_dir, "documents"), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the five nearest vectors by cosine of every fiftieth vector."""
    vectors = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return approximate_search.cosine_neighbours(vectors, vectors.where("id % 50 = 0"), 5)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that no later snapshot continues, as one training text."""
    return chat.format_conversations(read(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, from 0 to 1, and whether that is good enough to keep it."""
    docs = read(spark, data_dir, "documents")
    score = quality.quality(quality_model(spark, docs, data_dir), F.col("text"))
    scored = docs.select("doc_id", F.coalesce(remainder(4) == 2, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    text = html_text.main_text(html_text.train(), F.col("html"))
    return read(spark, data_dir, "pages").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def whole_embeddings(spark: SparkSession, data_dir: str, scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``vector`` of complete embeddings, each component x as floor(``scale`` * x)."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return read(spark, data_dir, "embeddings").where(usable(F.col("embedding"))).select(F.col("vec_id").alias("id"), "label", whole.alias("vector"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of forty centroids for each embedding of 64 components, after five rounds of k-means.

    The first centroids are the vectors whose ids have the smallest hashes, so every run starts alike.
    """
    vectors = whole_embeddings(spark, data_dir).where(F.size("vector") == 64)
    start = vectors.orderBy(F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256), "vector").limit(40)
    found = clustering.kmeans(vectors, np.array([r.vector for r in start.collect()], np.int64), 5)
    rows = found.rows.withColumnRenamed("id", "vec_id")
    totals = {r.cluster: r.total for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    of_clusters = [(i, totals.get(i, 0), sum(totals.values()), digest) for i, digest in enumerate(digests)]
    centroids = spark.createDataFrame(of_clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # one row a centroid
    return rows.join(F.broadcast(centroids), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding and each of its five positives, ten rows of other labels that score almost as high.

    Every seventh row counts as having the next label, which stands for wrong labels in the data.
    """
    label = F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = whole_embeddings(spark, data_dir).withColumn("label", label)
    return hard_negatives.hard_negatives(rows, rows.where("id % 100 = 0"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document's text is, by a suffix tree and by word frequencies, both learnt from four fifths of them."""
    scored = suffix_tree.text_scores(read(spark, data_dir, "documents"), remainder(5) != 1)
    return scored.withColumn("held_out", ~F.col("learns")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")

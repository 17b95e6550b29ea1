"""From raw documents to packed training sequences, in four stages.

Each stage takes the documents that the one before it kept and decides about all of them.  ``run`` writes
every stage's result to the shared checkpoint folder and reads it back for the next one, so a failure
costs one stage and not the whole run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import packing, quality, queries, simhash, toxicity
from revlens.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects.  A null text counts as empty."""
    model = queries.quality_model(spark, docs, sf_dir)
    return docs.where(quality.quality(model, F.col("text")) >= queries.GOOD_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity classifier rejects.  A null text counts as empty.

    The classifier learns from all labelled documents in ``sf_dir``, also from those no longer in ``docs``.
    """
    model = queries.toxicity_model(spark, queries.read(spark, sf_dir, "documents"), sf_dir)
    return docs.where(toxicity.toxicity(model, F.col("text")) < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group: the one with the smallest id, or any if none has an id."""
    return simhash.one_of_each(docs, words=3, max_bits=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences of 4096 tokens, with the tokens of each piece."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences made of ``documents`` in ``sf_dir``."""
    docs, out = queries.read(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage-{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

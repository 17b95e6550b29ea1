"""Bounded samples of labelled texts, for fitting classifiers on the driver."""

from __future__ import annotations

from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> pd.DataFrame:
    """About ``limit`` rows of ``text`` and ``label``, as many of each label if there are enough.

    ``labels`` has ``doc_id`` and ``label``, with few different labels; null ones are left out.  Which
    documents are taken depends on their ids alone, so a run can be repeated.
    """
    labels = labels.where("doc_id is not null and label is not null").select("doc_id", "label").distinct()
    sizes = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    taken = [(F.col("label") == label) & (place < limit / len(sizes) / size) for label, size in sizes.items()]
    chosen = labels.where(reduce(or_, taken, F.lit(False)))
    # about ``limit`` rows of two columns, which every executor can hold
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas()
    return rows.sort_values(["doc_id", "label"], kind="stable").reset_index(drop=True)

"""Tables kept as a log of changes: one folder of plain parquet files for each batch.

A batch writes the rows it changed, whole, to its own folder.  A batch that is applied again overwrites
that folder with the same rows, so a job that dies and starts over neither loses nor doubles anything.  The
table is the newest row of every key.  Rows marked ``removed`` are gone from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def start(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Makes sure that the table can be read before its first batch."""
    write(spark.createDataFrame([], schema), path, -1, mode="ignore")


def write(changes: DataFrame, path: str, batch_id: int, mode: str = "overwrite") -> None:
    """Writes the changed rows of a batch; a column ``removed``, if there is one, marks rows that leave the table."""
    if "removed" not in changes.columns:
        changes = changes.withColumn("removed", F.lit(False))
    changes.write.mode(mode).parquet(f"{path}/batch_id={batch_id}")


def newest(spark: SparkSession, path: str, schema: T.StructType, key: list[str], version: str = "batch_id", before: int | None = None) -> DataFrame:
    """The rows of the table: for each key the one with the greatest ``version``, unless it was removed.

    ``schema`` is that of the rows written.  ``before`` leaves out that batch and later ones, which a batch
    needs that is applied again.
    """
    stored = T.StructType([*schema.fields, T.StructField("removed", T.BooleanType()), T.StructField("batch_id", T.IntegerType())])
    log = spark.read.schema(stored).parquet(path)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    rest = [c for c in log.columns if c not in key]
    latest = log.groupBy(*key).agg(F.max(F.struct(F.col(version).alias("_version"), *rest)).alias("_row"))
    columns = [F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in schema.names]
    return latest.where(~F.col("_row.removed")).select(*columns)

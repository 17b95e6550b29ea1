"""Readers for review exports kept as text files rather than parquet tables.

* ``read_json_lines`` - one JSON object per line, read against a declared schema;
  keys the schema does not name are ignored, and a malformed line fails the job
  (or, with ``mode="PERMISSIVE"``, becomes a row of nulls).
* ``read_csv``        - comma-separated columns read by position against a declared
  schema.  Files that were concatenated from several exports repeat their header
  line; every line equal to the header is dropped, not only the first.

Both are plain Spark reads: the files are split across tasks and nothing passes
through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
    ]
)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType, mode: str = "FAILFAST") -> DataFrame:
    """Rows of ``schema`` from newline-delimited JSON files at ``path``."""
    return spark.read.schema(schema).option("mode", mode).json(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: list[str] | None = None,
    quote: str | None = None,
    escape: str = '"',
) -> DataFrame:
    """Rows of ``schema`` from CSV files at ``path``, minus every header line.

    Columns are taken by position and read as strings first, so that a header
    line repeated inside the data is recognised before any cast; ``header`` gives
    the header's field texts when they differ from the schema's names.  Empty
    fields become nulls.  ``quote=""`` splits on bare commas with no quoting.  A quote inside a quoted field
    is doubled, unless ``escape`` names another character for it.
    """
    names = [f.name for f in schema.fields]
    header = header or names
    if len(header) != len(names):
        raise ValueError("header must name every column of the schema")
    as_text = T.StructType([T.StructField(n, T.StringType()) for n in names])
    reader = spark.read.schema(as_text).option("header", False).option("mode", "PERMISSIVE").option("escape", escape)
    if quote is not None:
        reader = reader.option("quote", quote)
    raw = reader.csv(path)
    is_header = reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.lit(h)) for n, h in zip(names, header)])
    return raw.where(~is_header).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, business_id, stars`` from CSV exports of rated pairs, minus every header line.

    Such an export holds no missing ids: an empty field is an id of no characters.
    """
    rows = read_csv(spark, path, RATINGS_SCHEMA)
    return rows.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("user_id", "business_id")], "stars")

"""Writers: parquet tables, CSV files with a header, the one-object JSON profile
report and text reports.  All writes are Spark writes; nothing is gathered on
the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a parquet table at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    order_by: list[Column | str] | None = None,
    columns: list[str] | None = None,
    single_file: bool = False,
) -> None:
    """Write ``df`` (or only its ``columns``) as CSV, each file with a header line of the column names.

    With ``order_by`` the rows are globally sorted (range-partitioned sort), over the files in
    the order of their names; it may use columns that are not written.  ``single_file`` makes one task sort and
    write everything, which suits small results only.
    """
    out = df.orderBy(*order_by) if order_by else df
    out = out.select(*columns) if columns else out
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)


def profile_json(profile: DataFrame) -> DataFrame:
    """Render the one-row review profile as one JSON object per row (column ``value``).

    Ranked lists become arrays of ``[id, count]`` pairs in rank order; each pair
    is a two-element array of variants so that a string and a number can share it.
    """

    def pairs(list_col: str, id_field: str) -> Column:
        return F.transform(
            F.col(list_col),
            lambda s: F.array(s[id_field].cast("variant"), s["n"].cast("variant")),
        )

    body = F.struct(
        F.col("n_review_useful"),
        F.col("n_review_5_star"),
        F.col("n_characters"),
        F.col("n_user"),
        pairs("top20_user", "user_id").alias("top20_user"),
        F.col("n_business"),
        pairs("top20_business", "business_id").alias("top20_business"),
    )
    return profile.select(F.to_json(body).alias("value"))


def write_profile_json(profile: DataFrame, path: str) -> None:
    """Write the profile as one JSON object (a single text file with one line)."""
    profile_json(profile).coalesce(1).write.mode("overwrite").text(path)


def write_lines(lines: DataFrame, path: str, order_by: list[Column | str], text_col: str = "value") -> None:
    """Write one text line per row, in ``order_by`` order over the files in the order of their names."""
    lines.orderBy(*order_by).select(F.col(text_col).alias("value")).write.mode("overwrite").text(path)

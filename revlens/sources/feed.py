"""Parse and validate raw review-feed lines.

Each line is parsed once into a VARIANT with ``try_parse_json`` (strict JSON:
truncated text, single quotes, bare words or ``NaN`` give null instead of
failing the job), and each field's JSON type is read with ``schema_of_variant``.
Every feed row gets exactly one ``kind``: ``review`` (a valid review event),
``delete`` (a valid delete event) or ``reject`` with a ``reason``:
``not_json``, ``missing_field`` or ``bad_value``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import trim_ws

REQUIRED = ["review_id", "user_id", "business_id", "stars", "date"]
ID_FIELDS = ["review_id", "user_id", "business_id"]
COUNT_FIELDS = ["useful", "funny", "cool"]
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

EVENT_COLUMNS = [
    "feed_seq", "received_at", "review_id", "user_id", "business_id", "stars",
    "useful", "funny", "cool", "text", "date",
]
REJECT_COLUMNS = ["feed_seq", "received_at", "line", "reason"]


def parse_utc_datetime(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` read as UTC, whatever the session time zone; null
    when the text is not in that form or names no real time."""
    ts = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(text.rlike(_DATE_TEXT), ts)


def classify_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with ``kind``, ``reason`` and the typed event fields.

    Output columns: ``feed_seq, received_at, line, kind, reason`` followed by the
    event fields ``review_id ... date`` (null unless ``kind`` is ``review``;
    ``review_id`` is also set for ``delete``).

    Each step uses the columns of the one before several times, so Spark computes them once: the parsed
    line, the type and value of every field, the tests, and the kind.
    """
    fields = [*REQUIRED, *COUNT_FIELDS, "text", "deleted"]
    casts = {"stars": "double", "deleted": "boolean"} | dict.fromkeys(COUNT_FIELDS, "bigint")
    types = {f: F.col(f"_types.{f}") for f in fields}
    # the type of JSON null is VOID, and an absent key has none
    given = {f: F.coalesce(types[f] != "VOID", F.lit(False)) for f in fields}
    v = F.col("_v")

    parsed = feed.select("feed_seq", "received_at", "line", F.try_parse_json(trim_ws("line")).alias("_v"))
    typed = F.struct(
        "feed_seq", "received_at", "line",
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)).alias("_object"),
        F.struct(*[F.schema_of_variant(F.variant_get(v, f"$.{f}", "variant")).alias(f) for f in fields]).alias("_types"),
        *[F.try_variant_get(v, f"$.{f}", casts.get(f, "string")).alias(f) for f in fields if f != "date"],
        F.try_variant_get(v, "$.stars", "string").alias("_stars_text"),
        parse_utc_datetime(F.try_variant_get(v, "$.date", "string")).alias("date"),
    )
    # a filter on the kind would otherwise be moved below this step, with a copy of it for each field it tests
    typed = parsed.select(F.inline(F.array(typed)))

    def id_ok(f: str) -> Column:
        return (types[f] == "STRING") & (F.col(f) != "")

    stars_ok = (types["stars"].rlike(_NUMERIC) | ((types["stars"] == "STRING") & F.col("_stars_text").rlike(_NUMBER_TEXT))) & F.col("stars").between(1, 5)
    counts_ok = [~given[f] | (types[f].rlike(_INTEGRAL) & F.col(f).isNotNull()) for f in COUNT_FIELDS]
    text_ok = ~given["text"] | (types["text"] == "STRING")
    date_ok = (types["date"] == "STRING") & F.col("date").isNotNull()
    valid = reduce(and_, [*map(id_ok, ID_FIELDS), stars_ok, date_ok, *counts_ok, text_ok])
    is_delete = (types["deleted"] == "BOOLEAN") & F.col("deleted") & id_ok("review_id")
    reason = (
        F.when(~F.col("_object"), "not_json")
        .when(is_delete, "delete")
        .when(~reduce(and_, [given[f] for f in REQUIRED]), "missing_field")
        .when(valid, "review")
        .otherwise("bad_value")
    )
    judged = typed.withColumn("_found", reason)
    event = F.col("_found").isin("review", "delete")
    labelled = judged.withColumn("kind", F.when(event, F.col("_found")).otherwise("reject")).withColumn("reason", F.when(~event, F.col("_found")))
    return labelled.select(
        "feed_seq", "received_at", "line", "kind", "reason",
        F.when(event, F.col("review_id")).alias("review_id"),
        *[F.when(F.col("kind") == "review", F.col(f)).alias(f) for f in ("user_id", "business_id", "stars", *COUNT_FIELDS, "text", "date")],
    )


def review_events(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "review").select(*EVENT_COLUMNS)


def rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "reject").select(*REJECT_COLUMNS)


def change_events(classified: DataFrame, *more: str) -> DataFrame:
    """Valid review and delete events: ``feed_seq, deleted``, the review columns and ``more`` columns."""
    return classified.where(F.col("kind").isin("review", "delete")).select(
        "feed_seq",
        (F.col("kind") == "delete").alias("deleted"),
        "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date", *more,
    )

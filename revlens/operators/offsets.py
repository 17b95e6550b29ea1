"""Rating prediction from damped offsets: the mean rating, plus how far the business and then the user stray from it.

An offset is a sum of deviations divided by their number plus a damping, so few ratings move a prediction little.  An infinite
damping switches a part off: what is left is the plain mean, the business alone or the user alone.  One pass over the
ratings fits any number of dampings side by side, which makes comparing them cheap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import clamp_rating

#: (damping of businesses, damping of users)
Dampings = list[tuple[float, float]]


@dataclass
class OffsetModel:
    """Offsets of businesses and users, one for each pair of dampings, around the mean rating."""

    mean: float
    dampings: Dampings
    businesses: DataFrame  # business_id, business_offsets
    users: DataFrame  # user_id, user_offsets

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (``user_id``, ``business_id`` and any others) with ``predictions``, one for each pair of dampings, within 1 to 5.

        An unknown or null user or business has no offset, so a prediction is never null.
        """
        known = pairs.join(self.businesses, "business_id", "left").join(self.users, "user_id", "left")
        offsets = [[F.coalesce(F.col(c)[i], F.lit(0.0)) for c in ("business_offsets", "user_offsets")] for i in range(len(self.dampings))]
        predictions = F.array(*[clamp_rating(F.lit(self.mean) + business + user) for business, user in offsets])
        return known.select(*pairs.columns, predictions.alias("predictions"))

    def save(self, path: str) -> None:
        spark = self.businesses.sparkSession
        self.businesses.write.parquet(f"{path}/businesses")
        self.users.write.parquet(f"{path}/users")
        spark.createDataFrame([(self.mean, self.dampings)], "mean double, dampings array<struct<business double, user double>>").write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OffsetModel":
        mean, dampings = spark.read.parquet(f"{path}/settings").first()
        return cls(mean, [tuple(d) for d in dampings], spark.read.parquet(f"{path}/businesses"), spark.read.parquet(f"{path}/users"))


def fit_offsets(train: DataFrame, dampings: Dampings, default: float = 3.0) -> OffsetModel:
    """Learn from ``user_id, business_id, stars`` without nulls; a repeated rating counts each time.

    ``default`` is the mean if there are no ratings.  Users are measured by what businesses leave unexplained.
    """
    mean = train.agg(F.avg("stars")).first()[0]
    mean = default if mean is None else mean
    n, off = F.count(F.lit(1)), F.col("stars") - F.lit(mean)
    businesses = train.groupBy("business_id").agg(F.array(*[F.sum(off) / (n + F.lit(float(b))) for b, _ in dampings]).alias("business_offsets"))
    left = [F.sum(off - F.col("business_offsets")[i]) / (n + F.lit(float(u))) for i, (_, u) in enumerate(dampings)]
    users = train.join(businesses, "business_id").groupBy("user_id").agg(F.array(*left).alias("user_offsets"))
    return OffsetModel(mean, dampings, businesses, users)

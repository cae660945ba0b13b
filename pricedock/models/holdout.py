"""Train/test split for model evaluation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scored:
    """A model's scored rows and its metrics on the test set."""

    rows: DataFrame
    test_metrics: dict[str, float | None]


def with_holdout(prices: DataFrame) -> DataFrame:
    """Add an ``is_test`` flag that holds out about 20% of the securities.

    Splitting by security code prevents leakage from near-duplicate rows in other price types.
    """
    bucket = F.expr("mod(crc32(binary(coalesce(geneva_sycode, ''))), 5)")
    return prices.withColumn("is_test", bucket == 0)

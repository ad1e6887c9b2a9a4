"""Figures of the daily mart that re-sent transactions had misstated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.operators.marts import DAILY_KEYS


def count_once(ledger: DataFrame, key: str = "transaction_id", date: str = "transaction_date") -> DataFrame:
    """The ledger with every re-sent transaction once, on the earliest of its dates.

    Rows that have a ``key`` and agree in all columns but ``date`` (NULL equal to NULL) are one transaction; it has no
    date only if none of them has. Rows without a ``key`` can't be told apart from new ones and all stay.
    """
    others = [column for column in ledger.columns if column != date]
    sent_once = ledger.where(F.col(key).isNotNull()).groupBy(*others).agg(F.min(date).alias(date))
    return sent_once.select(*ledger.columns).union(ledger.where(F.col(key).isNull()))


def misstated_groups(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Groups of the published daily mart whose transaction count is another in the restated one, with both figures.

    A group that the restated mart doesn't have counts 0 there and has no net flow.
    """
    right = restated.select(*[F.col(k).alias(f"_{k}") for k in DAILY_KEYS], "transaction_count", "net_flow")
    same = F.lit(True)
    for k in DAILY_KEYS:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    left = published.select(
        *DAILY_KEYS, F.col("transaction_count").alias("published_count"), F.col("net_flow").alias("published_net_flow")
    )
    return left.join(right, same, "left").select(
        *DAILY_KEYS, "published_count", F.coalesce("transaction_count", F.lit(0)).cast("bigint").alias("restated_count"),
        "published_net_flow", F.col("net_flow").alias("restated_net_flow"),
    ).where("published_count != restated_count")

"""Member segmentation by transaction frequency, volume, payment mode and weekend activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from cardmart import columns as c
from cardmart.functions.calendar import is_weekend
from cardmart.functions.measures import has_payment_mode
from cardmart.periods import Period
from cardmart.sources.scratch import materialize

FEATURES = ("log_count", "log_volume", "credit_share", "weekend_share")


def build_spending_features(transactions: DataFrame, period: Period) -> DataFrame:
    """Build one feature row per member active in `period`. Refunds don't reduce the volume."""
    return (
        transactions.where(period.covers(c.TRANSACTION_TIME))
        .groupBy(c.MEMBER_ID)
        .agg(
            log1p(count("*")).alias("log_count"),
            log1p(F.sum(greatest(c.AMOUNT, lit(0)))).alias("log_volume"),
            (count_if(has_payment_mode(c.CREDIT)) / count("*")).alias("credit_share"),
            (count_if(is_weekend(c.TRANSACTION_TIME)) / count("*")).alias(
                "weekend_share"
            ),
        )
    )


def segment_members(
    transactions: DataFrame, period: Period, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each member's features and k-means `segment`. Features are standardized for clustering."""
    members = materialize(build_spending_features(transactions, period))
    stat_exprs = [
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURES
    ]
    stats = members.agg(*stat_exprs).first()
    scaled = [
        (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(FEATURES, stats)
        if has_variance
    ]
    if not scaled:
        return members.withColumn("segment", lit(0))

    features_df = members.withColumn("features", array_to_vector(array(scaled)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")

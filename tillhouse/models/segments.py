"""Customer segmentation for marketing by recency, frequency and spend (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import dated_purchases
from tillhouse.functions.money import total
from tillhouse.storage.scratch import checkpoint

_MEASURES = ("recency_days", "purchases", "spend")
_CELLS_PER_DEVIATION = 10


def _standardised_logs(customers: DataFrame) -> list[Column]:
    """Log-transform each non-constant measure and scale it to zero mean and unit variance."""
    logs = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _MEASURES
    ]
    moments = customers.agg(
        F.array(*map(F.avg, logs)), F.array(*map(F.stddev_pop, logs))
    )
    return [
        (log - mean) / stddev
        for log, mean, stddev in zip(logs, *moments.first(), strict=True)
        if stddev
    ]


def _fit_kmeans(
    customers: DataFrame, features: list[Column], segments: int, starts: int
) -> KMeansModel:
    """Bin customers into a fine grid and fit k-means on the cells, weighted by customer count.

    The grid barely grows with the data, and customers are scanned once instead of every iteration.
    """
    cells = checkpoint(
        customers.groupBy(
            F.array(*(F.floor(x * _CELLS_PER_DEVIATION) for x in features)).alias(
                "cell"
            )
        )
        .agg(
            array_to_vector(F.array(*map(F.avg, features))).alias("features"),
            F.count("*").alias("n"),
        )
        .sortWithinPartitions("cell")
    )
    kmeans = KMeans(
        k=segments, weightCol="n", predictionCol="segment", maxIter=40, tol=0.02
    )
    models = (kmeans.fit(cells, {kmeans.seed: seed}) for seed in range(starts))
    return min(models, key=lambda model: model.summary.trainingCost)


def segment_customers(
    facts: DataFrame, as_of: date, segments: int = 5, starts: int = 3
) -> DataFrame:
    """Assign each customer a k-means ``segment`` from standardised, log-scaled RFM features.

    The best of several initialisations is kept, because a single run may allocate a whole segment
    to an outlier such as a shared guest account.
    """
    customers = checkpoint(
        dated_purchases(facts)
        .filter(F.col("sale_date") < as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("sale_date")).alias("recency_days"),
            F.count("*").alias("purchases"),
            total("sale_amount").alias("spend"),
        )
    )
    features = _standardised_logs(customers)
    if not features:
        return customers.withColumn("segment", F.lit(0))
    assembled = customers.withColumn("features", array_to_vector(F.array(*features)))
    return (
        _fit_kmeans(customers, features, segments, starts)
        .transform(assembled)
        .drop("features")
    )

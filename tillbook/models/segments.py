"""Segment customers with k-means on transaction frequency, amount and direction."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import safe_divide
from tillbook.schema import PHONE, RECEIVE
from tillbook.sources.tables import create_literal_table

SEGMENTS = 4
MIN_STDDEV = 1e-12
MODEL_SCHEMA = "cluster_id int, centre array<double>, means array<double>, deviations array<double>"


def customer_behaviour(ledger: DataFrame) -> DataFrame:
    """Compute each customer's transaction count, mean amount and share of receives, using only positive amounts."""
    return (
        ledger.filter(F.col(PHONE).isNotNull() & (F.col("amount") > 0))
        .groupBy(PHONE)
        .agg(
            F.count("*").alias("transactions"),
            safe_divide(F.sum("amount"), F.count("*")).alias("mean_amount"),
            safe_divide(
                F.count_if(F.col("transaction_type") == RECEIVE), F.count("*")
            ).alias("receive_share"),
        )
    )


def fit_segments(behaviour: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Fit k-means and return each cluster's ``centre`` with the ``means`` and ``deviations`` for feature scaling."""
    means, stddevs = behaviour.agg(
        *(
            F.array(*(F.zeroifnull(agg_fn(feature)) for feature in _features()))
            for agg_fn in (F.avg, F.stddev_pop)
        )
    ).first()
    # Fall back to a single cluster if the input is empty or has no variance.
    centroids = [[0.0] * len(means)]
    if max(stddevs) > MIN_STDDEV:
        vectors = behaviour.select(
            array_to_vector(F.array(*_scale_features(means, stddevs))).alias("features")
        )
        model = KMeans(k=num_segments, seed=0, maxIter=100, tol=0.01).fit(vectors)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    scaling = {"means": means, "deviations": stddevs}
    rows = (
        {"cluster_id": cluster_id, "centre": centroid, **scaling}
        for cluster_id, centroid in enumerate(centroids)
    )
    return create_literal_table(behaviour.sparkSession, rows, MODEL_SCHEMA)


def assign_segments(behaviour: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid. Also works for customers not seen during training."""
    clusters = model.collect()
    scaled = _scale_features(clusters[0]["means"], clusters[0]["deviations"])
    distances = (
        F.struct(
            sum(
                F.pow(feature - coordinate, 2)
                for feature, coordinate in zip(scaled, cluster["centre"], strict=True)
            ),
            F.lit(cluster["cluster_id"]).alias("cluster_id"),
        )
        for cluster in clusters
    )
    return behaviour.withColumn(
        "cluster_id", F.array_min(F.array(*distances))["cluster_id"]
    )


def _features() -> list[Column]:
    return [F.log("transactions"), F.log("mean_amount"), F.col("receive_share")]


def _scale_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev > MIN_STDDEV else F.lit(0.0)
        for feature, mean, stddev in zip(_features(), means, stddevs, strict=True)
    ]

"""Source profiles: clusters of links whose emissions come from a similar mix of vehicle classes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, lit

from kerbside.functions.names import quoted
from kerbside.functions.numbers import is_positive, row_total
from kerbside.operators.joins import broadcast_if_small
from kerbside.plans.network.tonnes import InventoryTonnes
from kerbside.sources.sinks import write_parquet
from kerbside.workspace import new_shared_path, materialize, run_concurrently

NUM_CLUSTERS = 5
PROFILE_TABLE = "mean_profiles.parquet"

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)


def compute_vehicle_shares(tonnes: InventoryTonnes) -> DataFrame:
    """Return each emitting link's ``toid`` and one emission share column per vehicle type."""
    vehicle_types = tonnes.vehicle_types
    links = tonnes.class_columns().withColumn("_total", row_total(vehicle_types))
    share_exprs = (
        f"coalesce({name} / _total, 0D) AS {name}"
        for name in map(quoted, vehicle_types)
    )
    return links.filter(is_positive(col("_total"))).selectExpr("toid", *share_exprs)


def assign_clusters(
    shares: DataFrame, vehicle_types: Sequence[str], k: int = NUM_CLUSTERS
) -> DataFrame:
    """Add a ``cluster`` column with each link's k-means assignment, from 0 to ``k - 1``."""
    links = materialize(shares)
    if links.isEmpty():
        return links.withColumn("cluster", lit(0))
    features_df = links.withColumn(
        "features", array_to_vector(array(*map(quoted, vehicle_types)))
    )
    # The default block solver fails when there are fewer than k distinct points.
    estimators = (
        KMeans(
            k=k,
            seed=seed,
            maxIter=100,
            tol=0.002,
            solver="row",
            predictionCol="cluster",
        )
        for seed in SEEDS
    )
    models = run_concurrently(
        shares.sparkSession, (partial(kmeans.fit, features_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def link_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pollutant: str = "nox",
    year: int = 2019,
) -> DataFrame:
    """Cluster links into five source profiles and compute each link's distance to its centroid.

    The centroids, which characterise the type of road in each cluster, are written to Parquet.
    """
    tonnes = (
        InventoryTonnes.read(spark, data_dir).of_pollutants(pollutant).in_years(year)
    )
    share_columns = [quoted(name) for name in tonnes.vehicle_types]
    links = assign_clusters(compute_vehicle_shares(tonnes), tonnes.vehicle_types)
    means = links.groupBy("cluster").agg(
        count("*").alias("links"),
        *(expr(f"avg({name}) AS {name}") for name in share_columns),
    )
    output_dir = output_dir or new_shared_path(spark, "profiles")
    saved_means = write_parquet(means, f"{output_dir}/{PROFILE_TABLE}")
    centroids = broadcast_if_small(
        saved_means.select("cluster", array(*share_columns).alias("_mean"))
    )
    squared_distance = " + ".join(
        f"pow({name} - _mean[{index}], 2)" for index, name in enumerate(share_columns)
    )
    return links.join(centroids, "cluster").selectExpr(
        "toid", "cluster", f"sqrt({squared_distance}) distance"
    )

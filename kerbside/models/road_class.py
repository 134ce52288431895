"""Road class prediction from emissions, to fill missing values and detect errors in the register.

The model is naive Bayes on the logs of the link's length, tonnes per metre and vehicle mix. Unlike
the MLlib implementation, it skips null features and uses a heavy-tailed likelihood, making it
robust to missing lengths and data entry errors. A single aggregation fits all folds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    concat,
    expr,
    lit,
    log,
    log1p,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)

from kerbside.functions.arrays import array_sum_non_null
from kerbside.functions.names import label_at, quoted
from kerbside.functions.numbers import finite_log, row_total
from kerbside.models.folds import NUM_FOLDS, out_of_fold_totals, link_fold
from kerbside.operators.joins import broadcast_if_small
from kerbside.plans.network.tonnes import InventoryTonnes
from kerbside.schema import POLLUTANTS
from kerbside.sources.tables import read_table
from kerbside.workspace import materialize

# Added to every share to avoid log(0) when a vehicle class is absent from a link.
SHARE_FLOOR = 0.001

# Prior variance and its pseudo-count, which stabilise the variance estimates of rare classes.
PRIOR_VARIANCE, PRIOR_LINKS = 0.25, 5

_CLASS_MODEL_SCHEMA = (
    "struct<label: string, prior: double, mean: array<double>, variance: array<double>>"
)


def build_link_features(tonnes: InventoryTonnes, register: DataFrame) -> DataFrame:
    """Return ``road_class`` and a ``features`` array for each registered link with emissions."""
    vehicle_types = tonnes.vehicle_types
    total = col("_total")
    length = col("length_m")
    share_exprs = (
        f"avg({quoted(name)} / _total) + {SHARE_FLOOR}" for name in vehicle_types
    )
    profiles = (
        tonnes.class_columns()
        .withColumn("_total", row_total(vehicle_types))
        .filter(total > 0)
        .groupBy("toid")
        .agg(
            expr(f"array({', '.join(share_exprs)})").alias("mix"),
            *(
                avg(when(col("pollutant") == name, total)).alias(name)
                for name in POLLUTANTS
            ),
        )
    )
    raw_features = concat(
        array(length, *(try_divide(name, length) for name in POLLUTANTS)), "mix"
    )
    link_attributes = broadcast_if_small(
        register.select("toid", "road_class", "length_m")
    )
    return profiles.join(link_attributes, "toid").select(
        "toid", "road_class", transform(raw_features, finite_log).alias("features")
    )


def _compute_moments(links: DataFrame) -> dict[str, np.ndarray]:
    """Compute the link count, non-null count, sum and sum of squares by label, fold and feature."""
    value = coalesce("value", lit(0.0))
    rows = (
        links.dropna(subset="road_class")
        .select("road_class", link_fold().alias("fold"), posexplode("features"))
        .withColumnsRenamed({"pos": "feature", "col": "value"})
        .groupBy("road_class", "fold", "feature")
        .agg(F.count("*"), F.count("value"), F.sum(value), F.sum(value * value))
        .collect()
    )
    shape = NUM_FOLDS, len({row.feature for row in rows}), 4
    moments = {
        label: np.zeros(shape) for label in sorted({row.road_class for row in rows})
    }
    for label, fold, feature_index, *stats in rows:
        moments[label][fold, feature_index] = stats
    return moments


def _fit_class_model(label: str, moments: np.ndarray) -> dict:
    n_links, n_observed, total, sum_squares = moments.T
    mean = total / np.maximum(n_observed, 1)
    variance = (sum_squares - total * mean + PRIOR_LINKS * PRIOR_VARIANCE) / (
        n_observed + PRIOR_LINKS
    )
    return {
        "label": label,
        "prior": n_links[0],
        "mean": list(mean),
        "variance": list(variance),
    }


def _log_posterior(model: Column) -> Column:
    """Compute a class's log posterior using Student's t likelihoods with 4 degrees of freedom."""

    def log_density(value: Column, feature_index: Column) -> Column:
        deviation = value - model["mean"][feature_index]
        variance = model["variance"][feature_index]
        return -0.5 * log(variance) - 2.5 * log1p(
            deviation * deviation / (2 * variance)
        )

    score = log(model["prior"]) + array_sum_non_null(transform("features", log_density))
    return struct(score.alias("score"), model["label"].alias("label"))


def _fallback_label(labels: Sequence[str], class_counts: Sequence[float]) -> Column:
    """Return the most frequent label that another link has, for folds with no training data."""
    candidates = (
        when(lit(count > 1) | ~col("road_class").eqNullSafe(label), label)
        for count, label in sorted(zip(class_counts, labels), reverse=True)[:2]
    )
    return coalesce(*candidates, lit(None).cast("string"))


def classify(links: DataFrame) -> DataFrame:
    """Add ``predicted_class`` using a model trained on the labelled links in the other folds."""
    moments = _compute_moments(links)
    training_moments = {
        label: out_of_fold_totals(per_fold) for label, per_fold in moments.items()
    }
    models = [
        [
            _fit_class_model(label, stats[fold])
            for label, stats in training_moments.items()
            if stats[fold].any()
        ]
        for fold in range(NUM_FOLDS)
    ]
    candidates = label_at(models, link_fold(), f"array<{_CLASS_MODEL_SCHEMA}>")
    best_label = array_max(transform(candidates, _log_posterior))["label"]
    class_counts = [float(per_fold[:, 0, 0].sum()) for per_fold in moments.values()]
    fallback = _fallback_label(list(moments), class_counts)
    return links.withColumn("predicted_class", coalesce(best_label, fallback))


def road_class_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each registered link's road class from its emissions with an out-of-fold model."""
    register = read_table(spark, data_dir, "road_links")
    links = materialize(
        build_link_features(InventoryTonnes.read(spark, data_dir), register)
    )
    return classify(links).drop("features")

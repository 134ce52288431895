"""Projection of a link's future emissions from its current vehicle mix and register attributes."""

from __future__ import annotations

from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    transform,
)

from kerbside.functions.names import measure_array
from kerbside.functions.numbers import is_positive, row_total
from kerbside.models.folds import cross_predict
from kerbside.operators.joins import broadcast_if_small, join_broadcast_or_salted
from kerbside.plans.network.tonnes import InventoryTonnes
from kerbside.sources.tables import read_table
from kerbside.workspace import materialize

EFFECT_COLUMNS = ("road_class", "district")

# Data entry errors produce extreme ratios, so training labels are winsorised at these quantiles.
CREDIBLE_RANGE = [0.03, 0.97]

# Pseudo-count that shrinks group effects towards zero, which matters in small networks.
PRIOR_LINKS = 40


def _build_examples(
    tonnes: InventoryTonnes, register: DataFrame, base_year: int, target_year: int
) -> DataFrame:
    base_measures, target_measures = (
        tonnes.in_years(year).measures for year in (base_year, target_year)
    )
    return (
        tonnes.in_years(base_year, target_year)
        .wide()
        .join(
            broadcast_if_small(register.select("toid", *EFFECT_COLUMNS)), "toid", "left"
        )
        .select(
            "toid",
            row_total([measure.column for measure in base_measures]).alias("base"),
            row_total([measure.column for measure in target_measures]).alias("target"),
            measure_array(base_measures).alias("cells"),
            *EFFECT_COLUMNS,
        )
    )


def _fit_group_effects(training: DataFrame, group_column: str) -> DataFrame:
    """Compute the regularised mean residual by ``group_column``, which may have any cardinality."""
    effect = F.sum(col("label") - col("prediction")) / (count("*") + PRIOR_LINKS)
    return materialize(training.groupBy(group_column).agg(effect.alias("effect")))


def _add_group_effect(
    links: DataFrame, effects: DataFrame, group_column: str
) -> DataFrame:
    """Add each link's group effect to its ``prediction``, using zero for unseen groups."""
    joined = join_broadcast_or_salted(links, effects, [group_column], "left")
    return joined.withColumn("prediction", expr("prediction + ifnull(effect, 0)")).drop(
        "effect"
    )


def _with_features(links: DataFrame) -> DataFrame:
    """Add a ``features`` vector of base-year vehicle class shares and missing-value indicators."""
    shares = transform("cells", lambda cell: coalesce(cell / col("base"), lit(0.0)))
    missing_flags = transform("cells", lambda cell: cell.isNull().cast("double"))
    return links.withColumn("features", array_to_vector(concat(shares, missing_flags)))


def _predict_log_growth(
    ridge: float, training: DataFrame, held_out: DataFrame
) -> DataFrame:
    """Predict ``log(target / base)``, defaulting to zero growth if there is no training data.

    Fit a ridge regression on the vehicle mix, then fit group effects to the remaining residuals,
    with one aggregation for each of ``EFFECT_COLUMNS`` in turn.
    """
    training = training.withColumn("label", log("target") - log("base"))
    label_bounds = training.approxQuantile("label", CREDIBLE_RANGE, 0.001)
    if not label_bounds:
        return held_out.withColumn("prediction", lit(0.0))

    def clamp(column: str) -> Column:
        return least(greatest(column, lit(label_bounds[0])), lit(label_bounds[1]))

    training = training.withColumn("label", clamp("label"))
    model = LinearRegression(solver="normal", regParam=ridge).fit(training)
    training, held_out = materialize(model.transform(training)), model.transform(
        held_out
    )
    for group_column in EFFECT_COLUMNS:
        effects = _fit_group_effects(training, group_column)
        training, held_out = (
            _add_group_effect(links, effects, group_column)
            for links in (training, held_out)
        )
    return held_out.withColumn("prediction", clamp("prediction"))


def projection_model(
    spark: SparkSession,
    data_dir: str,
    pollutant: str = "nox",
    base_year: int = 2019,
    target_year: int = 2030,
) -> DataFrame:
    """Project each link's emissions with an out-of-fold model (default: NOx, 2019 to 2030)."""
    tonnes = InventoryTonnes.read(spark, data_dir).of_pollutants(pollutant)
    examples = _build_examples(
        tonnes, read_table(spark, data_dir, "road_links"), base_year, target_year
    )
    links = materialize(examples).filter(
        is_positive(col("base")) & is_positive(col("target"))
    )
    if n_links := links.count():
        projected = cross_predict(
            _with_features(links), partial(_predict_log_growth, PRIOR_LINKS / n_links)
        )
    else:
        projected = links.withColumn("prediction", lit(0.0))
    return projected.select(
        "toid",
        col("base").alias(f"tonnes_{base_year}"),
        col("target").alias(f"tonnes_{target_year}"),
        (col("base") * exp("prediction")).alias(f"predicted_{target_year}"),
    )

"""Audit data loss from the global trim, which most affects groups with large reported values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from kerbside.functions.numbers import is_finite, percent
from kerbside.operators.cleaning import (
    TRIM_QUANTILES,
    drop_missing,
    compute_trim_bounds,
)
from kerbside.operators.quantiles import Quantile, locate_quantiles
from kerbside.plans.analysis.facts import read_facts

SENSITIVITY_QUANTILES = ((0.0001, 0.9999), (0.001, 0.999), TRIM_QUANTILES, (0.05, 0.95))


def _finite_sum(condition: Column) -> Column:
    return F.sum(
        when(condition & is_finite("emissions"), col("emissions")).otherwise(0.0)
    )


def trim_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the facts and emissions removed by the global trim per pollutant and vehicle class."""
    facts = drop_missing(read_facts(spark, data_dir))
    value, (lo, hi) = col("emissions"), compute_trim_bounds(facts).columns()
    kept_sum = _finite_sum(value.between(lo, hi))
    lost_sum = _finite_sum(value > hi)
    return facts.groupBy("pollutant", "vehicle_type").agg(
        count("*").alias("facts"),
        count_if(value < lo).alias("below"),
        count_if(value > hi).alias("above"),
        kept_sum.alias("kept_sum"),
        lost_sum.alias("lost_sum"),
        percent(lost_sum, kept_sum + lost_sum).alias("lost_pct"),
    )


def trim_sensitivity(
    spark: SparkSession,
    data_dir: str,
    quantile_pairs: Sequence[tuple[float, float]] = SENSITIVITY_QUANTILES,
) -> DataFrame:
    """Report the data retained per pollutant at different trim thresholds, to help choose one.

    Evaluating all quantile pairs takes the same passes over the data as a single trim.
    """
    facts = drop_missing(read_facts(spark, data_dir))
    value = col("emissions")
    quantiles = [
        Quantile(probability) for pair in quantile_pairs for probability in pair
    ]
    brackets = locate_quantiles(facts, "emissions", quantiles).brackets
    bounds = {
        quantile.probability: bracket.low
        for quantile, bracket in zip(quantiles, brackets)
    }

    def build_trim_stats(pair: tuple[float, float]) -> Column:
        lo, hi = (lit(bounds.get(probability)).cast("double") for probability in pair)
        return struct(
            lit(pair[0]).alias("lower"),
            lit(pair[1]).alias("upper"),
            lo.alias("lo"),
            hi.alias("hi"),
            count_if(value.between(lo, hi)).alias("kept"),
            _finite_sum(value.between(lo, hi)).alias("kept_sum"),
        )

    totals = facts.groupBy("pollutant").agg(
        count("*").alias("facts"),
        array(*map(build_trim_stats, quantile_pairs)).alias("outcomes"),
    )
    return totals.select("pollutant", "facts", inline("outcomes"))

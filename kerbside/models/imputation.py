"""Imputation of each inventory cell from the link's other cells.

The model works on a cell's *residual*: its log minus the mean log for the same pollutant, vehicle
class and year on other links. All of a link's pollutants come from the same traffic, so a cell's
residual is close to the mean residual of the link's other pollutants for that class and year, plus
an *offset* that is nearly constant across years. No estimate uses its own cell, so comparing
estimates with observed values is a held-out evaluation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from kerbside.functions.arrays import array_count_non_null, array_median_non_null
from kerbside.functions.names import measure_array, measure_labels, normalise_pollutant
from kerbside.functions.numbers import finite_log
from kerbside.models.folds import NUM_FOLDS, out_of_fold_totals, link_fold
from kerbside.operators.joins import join_broadcast_or_salted
from kerbside.plans.network.tonnes import LINK_KEYS, InventoryTonnes
from kerbside.schema import POLLUTANTS, Measure
from kerbside.workspace import materialize

# Cap on log estimates to prevent overflow in exp().
MAX_LOG = 700.0

# A cell that is 1,000 times too large distorts the estimates of related cells about 30-fold.
SUSPECT_FACTOR = 100.0

# Links per block. Limits memory use, as estimation allocates many arrays the size of its input.
BLOCK_LINKS = 256


def _safe_divide(total: np.ndarray, count: np.ndarray) -> np.ndarray:
    return np.divide(total, count, out=np.full(total.shape, np.nan), where=count > 0)


def _coalesce_nan(*choices: np.ndarray | float) -> np.ndarray:
    return reduce(lambda acc, fallback: np.where(np.isnan(acc), fallback, acc), choices)


def _fit_out_of_fold_stats(
    rows: DataFrame, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the out-of-fold mean log and share of positive values by fold, substance and cell."""
    log_value = finite_log(col("value"))
    totals = (
        rows.select("fold", "substance", posexplode("tonnes").alias("cell", "value"))
        .groupBy("fold", "substance", "cell")
        .agg(coalesce(F.sum(log_value), lit(0.0)), F.count(log_value), F.count("value"))
    )
    fold_totals = np.zeros((NUM_FOLDS, len(POLLUTANTS) + 1, n_cells, 3))
    for fold, substance, cell, *stats in totals.collect():
        fold_totals[fold, substance, cell] = stats
    log_sums, n_positive, n_observed = np.moveaxis(
        out_of_fold_totals(fold_totals), -1, 0
    )
    return _coalesce_nan(_safe_divide(log_sums, n_positive), 0.0), _safe_divide(
        n_positive, n_observed
    )


def _estimate(
    observed: np.ndarray,
    link_indices: np.ndarray,
    typical: np.ndarray,
    emitting: np.ndarray,
    same_class: np.ndarray,
) -> np.ndarray:
    """Estimate every cell, treating NaN as missing. ``link_indices`` maps each row to its link."""
    other_cells = 1.0 - np.eye(len(same_class))
    other_years = other_cells * same_class

    def masked_mean(mask: np.ndarray, values: np.ndarray) -> np.ndarray:
        return _safe_divide(np.nan_to_num(values) @ mask, ~np.isnan(values) @ mask)

    def sum_other_rows(values: np.ndarray) -> np.ndarray:
        return (
            np.add.reduceat(values, np.flatnonzero(np.diff(link_indices, prepend=-1)))[
                link_indices
            ]
            - values
        )

    residual = (
        np.log(np.where((observed > 0) & (observed < np.inf), observed, np.nan))
        - typical
    )
    has_residual = np.isfinite(residual).astype(float)
    other_pollutant_mean = _safe_divide(
        sum_other_rows(np.nan_to_num(residual)), sum_other_rows(has_residual)
    )
    offset = residual - other_pollutant_mean
    expected_residual = _coalesce_nan(
        other_pollutant_mean + masked_mean(other_years, offset),
        masked_mean(other_years, residual),
        other_pollutant_mean + masked_mean(other_cells, offset),
        masked_mean(other_cells, residual),
        other_pollutant_mean,
        0.0,
    )
    is_emitting = (
        _coalesce_nan(masked_mean(other_years, np.sign(observed)), emitting, 1.0) >= 0.5
    )
    return is_emitting * np.exp(np.minimum(typical + expected_residual, MAX_LOG))


def _estimate_batch(
    links: pa.Array, typical: np.ndarray, emitting: np.ndarray, same_class: np.ndarray
) -> pa.Array:
    """Estimate each link's rows, processing links in blocks to keep working memory bounded."""
    row_counts = links.value_lengths().to_numpy()
    n_cells = len(same_class)
    offsets = np.concatenate([[0], np.cumsum(row_counts)])
    estimates = np.empty((offsets[-1], n_cells))
    for start in range(0, len(links), BLOCK_LINKS):
        end = min(start + BLOCK_LINKS, len(links))
        rows = links[start:end].flatten()
        cells = rows.field("tonnes").flatten().to_numpy(zero_copy_only=False)
        stats_index = rows.field("fold").to_numpy(), rows.field("substance").to_numpy()
        estimates[offsets[start] : offsets[end]] = _estimate(
            cells.reshape(len(rows), n_cells),
            np.repeat(np.arange(end - start), row_counts[start:end]),
            typical[stats_index],
            emitting[stats_index],
            same_class,
        )
    row_estimates = pa.ListArray.from_arrays(
        np.arange(len(estimates) + 1) * n_cells, estimates.ravel()
    )
    return pa.ListArray.from_arrays(offsets, row_estimates)


def _build_estimates_column(
    measures: Sequence[Measure], typical: np.ndarray, emitting: np.ndarray
) -> Column:
    """Build a column with one array of estimates per element of a link's ``rows``."""
    vehicle_types = np.array([measure.vehicle_type for measure in measures])

    @arrow_udf("array<array<double>>")
    def estimate(links: pa.Array) -> pa.Array:
        return _estimate_batch(
            links, typical, emitting, same_class=vehicle_types[:, None] == vehicle_types
        )

    return estimate("rows")


def _estimate_links(tonnes: InventoryTonnes) -> DataFrame:
    """Return arrays of per-cell mean ``tonnes`` and ``estimates`` for each link and pollutant."""
    measures = tonnes.measures
    # Spelling variants share their canonical pollutant's statistics; unrecognised names are pooled.
    substance = array_position(
        lit(list(POLLUTANTS)), normalise_pollutant(col("pollutant"))
    )
    group_columns = {"fold": link_fold(), "substance": coalesce(substance, lit(0))}
    means = materialize(tonnes.wide(function="avg").withColumns(group_columns))
    rows = means.withColumn("tonnes", measure_array(measures)).filter(
        "array_max(tonnes) >= 0"
    )
    # Only canonical pollutants are grouped together, which limits groups to len(POLLUTANTS) rows.
    non_canonical_name = when(~col("pollutant").isin(*POLLUTANTS), col("pollutant"))
    links = rows.groupBy("toid", non_canonical_name).agg(
        collect_list(struct("pollutant", "fold", "substance", "tonnes")).alias("rows")
    )
    return (
        links.withColumn(
            "estimates",
            _build_estimates_column(
                measures, *_fit_out_of_fold_stats(rows, len(measures))
            ),
        )
        .select("toid", inline(arrays_zip("rows", "estimates")))
        .select("toid", "rows.pollutant", "rows.tonnes", "estimates")
    )


def _explode_cells(rows: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    cell_index = col("cell")
    return (
        rows.select("*", posexplode("tonnes").alias("cell", "observed"))
        .withColumns(
            measure_labels(measures, cell_index)
            | {"estimate": col("estimates")[cell_index]}
        )
        .select(*LINK_KEYS, "vehicle_type", "year", "observed", "estimate")
    )


def impute(tonnes: InventoryTonnes) -> DataFrame:
    """Return each cell's mean ``observed`` value and its ``estimate``, per link and pollutant."""
    return _explode_cells(_estimate_links(tonnes), tonnes.measures)


def estimate_stored_cells(tonnes: InventoryTonnes) -> DataFrame:
    """Like :func:`impute`, but estimate the cells of each stored row instead of their means.

    A link's rows can be road sections of very different lengths, so its estimates are scaled by
    each row's median observed-to-estimate ratio, which is robust to a single outlier.
    """
    stored_rows = tonnes.rows.select(*LINK_KEYS, tonnes.cell_array().alias("tonnes"))
    estimates = materialize(_estimate_links(tonnes).drop("tonnes"))
    ratios = zip_with("tonnes", "estimates", lambda x, y: when(x > 0, try_divide(x, y)))
    scale_factor = when(
        array_count_non_null("ratios") > 2, array_median_non_null("ratios")
    ).otherwise(1.0)
    rows = (
        join_broadcast_or_salted(stored_rows, estimates, LINK_KEYS)
        .withColumn("ratios", ratios)
        .withColumn("size", explode(array(scale_factor)))
        .withColumn(
            "estimates", transform("estimates", lambda value: value * col("size"))
        )
    )
    return _explode_cells(rows, tonnes.measures)


def missing_value_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every inventory cell in tonnes, missing or not, from the link's other values."""
    return impute(InventoryTonnes.read(spark, data_dir))


def suspect_cells(
    spark: SparkSession, data_dir: str, factor: float = SUSPECT_FACTOR
) -> DataFrame:
    """Return stored cells whose value exceeds ``factor`` times their estimate.

    These are mostly unit errors. Unlike trimming, this also detects them on low-traffic roads and
    does not flag valid large values on busy ones. ``times_expected`` is infinite where the estimate
    is zero.
    """
    observed = col("observed")
    estimate = col("estimate")
    outliers = estimate_stored_cells(InventoryTonnes.read(spark, data_dir)).filter(
        observed > factor * estimate
    )
    times_expected = coalesce(try_divide(observed, estimate), lit(math.inf))
    return outliers.withColumn("times_expected", times_expected)

"""Iterative sigma clipping on a log scale, exact for groups of any size.

Running one Spark pass per iteration would take dozens of passes. Instead, each pass aggregates a
group into bins with their moments: one central bin and narrow bins for the tails. Iterations run
on these aggregates as long as every clipping threshold falls between two bins. Another pass is
needed only when a threshold splits a bin, and only for the affected groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    floor,
    lit,
    log,
    sort_array,
    stddev_pop,
    struct,
    var_pop,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from kerbside.operators.joins import join_broadcast_or_salted
from kerbside.workspace import materialize

# Bins per factor of e. A group's bin count is bounded by its value range, not its row count.
NUM_BINS = 4096

# Values within this fraction of the clipping limit from the mean share a single central bin.
CORE_SHARE = 0.6

_CLIP_RESULT_TYPE = pa.struct(
    [
        ("settled", pa.bool_()),
        ("kept", pa.int64()),
        ("rounds", pa.int32()),
        *(
            (name, pa.float64())
            for name in ("lowest", "highest", "low", "high", "mean", "limit")
        ),
    ]
)


def _sigma_clip_bins(bins: dict[str, np.ndarray], n_sigma: float) -> dict:
    """Sigma-clip one group's bins until convergence or until a threshold splits a bin."""
    iterations = 0
    while True:
        size = bins["size"]
        low = bins["low"]
        high = bins["high"]
        count = int(size.sum())
        result = {
            "kept": count,
            "lowest": bins["lowest"].min(),
            "highest": bins["highest"].max(),
        }
        if low.min() == high.max():
            return result | {"settled": True, "rounds": iterations}
        mean = (size * bins["mean"]).sum() / count
        sum_of_squares = (size * (bins["variance"] + (bins["mean"] - mean) ** 2)).sum()
        limit = n_sigma * np.sqrt(sum_of_squares / (count - 1))
        in_bounds = (low >= mean - limit) & (high <= mean + limit)
        if in_bounds.all():
            return result | {"settled": True, "rounds": iterations}
        iterations += 1
        if (~in_bounds & (high >= mean - limit) & (low <= mean + limit)).any():
            bounds = {
                "low": max(low.min(), mean - limit),
                "high": min(high.max(), mean + limit),
            }
            return bounds | {
                "settled": False,
                "rounds": iterations,
                "mean": mean,
                "limit": limit,
            }
        bins = {name: column[in_bounds] for name, column in bins.items()}


def _clip_pass(
    values: DataFrame,
    active_groups: DataFrame,
    keys: Sequence[str],
    n_sigma: float,
    bins: int,
) -> DataFrame:
    """Bin each group's remaining values and run as many iterations as the bins can resolve."""

    @arrow_udf(from_arrow_type(_CLIP_RESULT_TYPE))
    def clip_groups(histograms: pa.Array) -> pa.Array:
        flat_bins = histograms.flatten()
        offsets = np.cumsum(histograms.value_lengths())[:-1]
        names = [field.name for field in flat_bins.type]
        group_arrays = zip(
            *(np.split(flat_bins.field(name).to_numpy(), offsets) for name in names)
        )
        return pa.array(
            [
                _sigma_clip_bins(dict(zip(names, arrays)), n_sigma)
                for arrays in group_arrays
            ],
            _CLIP_RESULT_TYPE,
        )

    bin_stats = struct(
        F.min("_log").alias("low"),
        F.max("_log").alias("high"),
        F.count("*").alias("size"),
        avg("_log").alias("mean"),
        var_pop("_log").alias("variance"),
        F.min("_value").alias("lowest"),
        F.max("_value").alias("highest"),
    )
    log_value = col("_log")
    group_cols = [*keys, "n", "rounds"]
    in_tail = F.abs(log_value - col("_outcome.mean")) > CORE_SHARE * col(
        "_outcome.limit"
    )
    # Skip the central bin for small groups, where a few extreme outliers can dominate the variance.
    in_tail |= col("n") <= bins
    return (
        join_broadcast_or_salted(values, active_groups, keys)
        .where(log_value.between(col("_outcome.low"), col("_outcome.high")))
        .groupBy(*group_cols, when(in_tail, floor(log_value * bins)))
        .agg(bin_stats.alias("_bin"))
        .groupBy(*group_cols)
        .agg(sort_array(collect_list("_bin")).alias("_bins"))
        .select(*group_cols, clip_groups("_bins").alias("_outcome"))
        .withColumn("rounds", col("rounds") + col("_outcome.rounds"))
    )


def compute_sigma_clip_ranges(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    n_sigma: float = 3.0,
    bins: int = NUM_BINS,
) -> DataFrame:
    """Clip log values more than ``n_sigma`` standard deviations from the mean, until convergence.

    Values must be finite and positive. Returns each group's initial count ``n``, final count
    ``kept``, number of iterations that removed values (``rounds``), and ``lowest`` and ``highest``
    retained values.
    """
    if n_sigma < 1:
        raise ValueError(
            "A reach below one deviation could remove all values of a group."
        )
    materialized_df = materialize(df.select(*keys, col(value).alias("_value")))
    values = materialized_df.withColumn("_log", log("_value"))
    initial_state = struct(
        F.min("_log").alias("low"),
        F.max("_log").alias("high"),
        avg("_log").alias("mean"),
        (n_sigma * stddev_pop("_log")).alias("limit"),
    )
    active_groups = materialize(
        values.groupBy(*keys).agg(
            F.count("*").alias("n"),
            lit(0).alias("rounds"),
            initial_state.alias("_outcome"),
        )
    )
    converged_dfs = []
    while True:
        pass_result = materialize(
            _clip_pass(values, active_groups, keys, n_sigma, bins)
        )
        converged_dfs.append(pass_result.where("_outcome.settled"))
        active_groups = pass_result.where("NOT _outcome.settled")
        if active_groups.isEmpty():
            return reduce(DataFrame.union, converged_dfs).select(
                *keys,
                "n",
                "_outcome.kept",
                "rounds",
                "_outcome.lowest",
                "_outcome.highest",
            )

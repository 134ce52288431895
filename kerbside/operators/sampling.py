"""Deterministic stratified sampling with a fixed sample size per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from kerbside.operators.joins import join_broadcast_or_salted
from kerbside.operators.ordering import top_k_per_group
from kerbside.operators.quantiles import bracket_ranks_by_group
from kerbside.operators.versions import deduplicate_rows
from kerbside.workspace import materialize


def sample_per_group(
    df: DataFrame, keys: Sequence[str], id_column: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` distinct rows per group and add their sampling ``weight``.

    Rows with the smallest id hashes are selected, so the sample is uniform and independent of row
    order. A first pass finds an upper bound on each group's largest selected hash. Only rows up to
    that cutoff, slightly more than ``size``, are then grouped and sorted.
    """
    id_hash = shiftrightunsigned(xxhash64(lit(seed), id_column), 11).cast("double")
    hashed = df.withColumn("_lot", id_hash)
    distinct_ids = hashed.select(*keys, id_column, "_lot").distinct()
    brackets = bracket_ranks_by_group(
        distinct_ids, keys, "_lot", {"last": lambda n: least(n, lit(size))}
    )
    weight = greatest(col("n") / size, lit(1.0))
    cutoffs = brackets.select(
        *keys, col("high").alias("_cutoff"), weight.alias("weight")
    )
    candidates = join_broadcast_or_salted(hashed, materialize(cutoffs), keys).filter(
        "_lot <= _cutoff"
    )
    sampled = top_k_per_group(
        deduplicate_rows(candidates), keys, ["_lot", id_column], size
    )
    return sampled.select(*df.columns, "weight")

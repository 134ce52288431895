"""Join per-group aggregates and lookup tables to rows whose join keys may be heavily skewed."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from kerbside.operators.sizing import estimated_bytes, shuffle_partitions

BROADCAST_BYTES = 8 * 1024 * 1024

# Skewed keys are detected by counting rows in this many hash buckets per shuffle partition.
BUCKETS_PER_PARTITION = 32

# A bucket is skewed if it exceeds both this fraction of the mean partition size and this row count.
BUSY_SHARE, BUSY_ROWS = 0.25, 5000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise leave it for a shuffle join."""
    return broadcast(df) if estimated_bytes(df) <= BROADCAST_BYTES else df


def estimate_salt_count(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> Column | None:
    """Return an expression for the salt count of each row's key, or None if no key is skewed.

    A key that shares its hash bucket with a skewed key is also salted. This scans the key columns
    once and collects one count per bucket. ``num_partitions`` is the partition count of the
    upcoming shuffle and defaults to the session setting.
    """
    num_partitions = num_partitions or shuffle_partitions(rows)
    bucket = pmod(xxhash64(*keys), lit(num_partitions * BUCKETS_PER_PARTITION))
    sizes = Counter(dict(rows.groupBy(bucket).count().collect()))
    threshold = max(BUSY_SHARE * sizes.total() / num_partitions, BUSY_ROWS)
    salt_counts = {
        bucket_id: math.ceil(size / threshold)
        for bucket_id, size in sizes.most_common()
        if size > threshold
    }
    if not salt_counts:
        return None
    salt_count_map = map_from_arrays(
        lit(list(salt_counts)), lit(list(salt_counts.values()))
    )
    return when(
        bucket.isin(*salt_counts), salt_count_map[bucket.cast("int")]
    ).otherwise(1)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe equality, keeping the key columns from the left side."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_salted(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle-join ``rows`` to a table with about one row per key, salting skewed keys.

    Rows with skewed keys are salted by input partition so they stay distributed, and the matching
    row in ``groups`` is replicated for each salt. The join keys must have the same types on both
    sides, and ``how`` must not keep unmatched rows from ``groups``.
    """
    salt_count = estimate_salt_count(rows, keys)
    if salt_count is None:
        return join_null_safe(rows, groups, keys, how)
    salted_rows = rows.withColumn("_salt", spark_partition_id() % salt_count)
    replicated_groups = groups.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return join_null_safe(salted_rows, replicated_groups, [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_broadcast_or_salted(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a small, materialized ``groups`` table; otherwise use :func:`join_salted`."""
    if estimated_bytes(groups) <= BROADCAST_BYTES:
        return join_null_safe(rows, broadcast(groups), keys, how)
    return join_salted(rows, groups, keys, how)

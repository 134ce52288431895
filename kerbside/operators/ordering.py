"""Row numbering, ranking and lag/lead over a sort order.

A window processes each of its partitions in a single task. That is fine for a summary, but not for
the links of a pollutant or the records of a skewed key, so those are range-partitioned by the sort
order. Each range is numbered in its own task and then offset by the sizes of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
)

from kerbside.functions.names import label_at
from kerbside.functions.numbers import integer_divide
from kerbside.operators.joins import join_broadcast_or_salted
from kerbside.operators.sizing import shuffle_partitions
from kerbside.workspace import checkpoint, materialize

SortOrder = Sequence[Column | str]

NEIGHBOUR_BLOCK_ROWS = 4096

# Spark numbers output files with five digits, so more ranges would not sort correctly by file name.
MAX_RANGES = 100_000


def number_summary_rows(
    summary: DataFrame, order: SortOrder, name: str = "position"
) -> DataFrame:
    """Sort a summary and number its rows from 1.

    This runs in a single task, so use it only for tables that grow with the number of categories
    rather than with data volume.
    """
    return summary.withColumn(name, row_number().over(Window.orderBy(*order))).orderBy(
        name
    )


def top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task keeps at most ``k`` rows."""
    return number_summary_rows(df.orderBy(*order).limit(k), order)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``.

    Spark also applies the limit before the shuffle, so a task sends at most ``k`` rows per group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)


def _build_literal_lookup(offsets: DataFrame) -> dict[str, Column]:
    """Build a literal lookup of per-range offsets that, unlike a join, cannot cause a shuffle."""
    rows = offsets.collect()
    offset_by_range = {row["_range"]: row["_shift"] for row in rows}
    offset_list = [
        offset_by_range.get(i) for i in range(max(offset_by_range, default=0) + 1)
    ]
    return {
        "_shift": label_at(offset_list, col("_range"), "bigint"),
        "group_size": lit(rows[0].group_size if rows else 0).cast("bigint"),
    }


def number_rows(
    df: DataFrame,
    order: SortOrder,
    within: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` within each group and ``group_size``, for groups of any size.

    End ``order`` with a unique column, since tied rows go to the same task. Without ``within``, the
    output partitions and their rows are ordered by position. ``num_partitions`` sets the number of
    range partitions, which is otherwise left to Spark.
    """
    target_count = num_partitions or shuffle_partitions(df)
    partition_args = (
        [min(target_count, MAX_RANGES)]
        if num_partitions or target_count > MAX_RANGES
        else []
    )
    partitioned_df = checkpoint(
        df.repartitionByRange(*partition_args, *within, *order)
        .sortWithinPartitions(*within, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    range_stats = partitioned_df.groupBy("_range", *within).agg(
        count("*").alias("_size"), F.max("_row").alias("_last_row")
    )
    window = Window.partitionBy(*within)
    offsets = range_stats.select(
        "_range",
        *within,
        (F.sum("_size").over(window.orderBy("_range")) - col("_last_row")).alias(
            "_shift"
        ),
        F.sum("_size").over(window).alias("group_size"),
    )
    if within:
        with_offsets = join_broadcast_or_salted(
            partitioned_df, materialize(offsets), ["_range", *within]
        )
    else:
        with_offsets = partitioned_df.withColumns(_build_literal_lookup(offsets))
    position = col("_row") + col("_shift")
    return with_offsets.withColumn("position", position).drop(
        "_range", "_row", "_shift"
    )


def with_tie_range(numbered_df: DataFrame, tie_cols: Sequence[str]) -> DataFrame:
    """Add ``first_tied`` and ``last_tied``, the position range of rows equal in ``tie_cols``.

    ``first_tied`` is the competition rank, and the mean of the two is the average rank.
    """
    ties = (
        numbered_df.groupBy(*tie_cols)
        .agg(
            F.min("position").alias("first_tied"), F.max("position").alias("last_tied")
        )
        .filter("first_tied < last_tied")
    )
    return join_broadcast_or_salted(
        numbered_df, materialize(ties), tie_cols, "left"
    ).withColumns(
        {name: coalesce(name, "position") for name in ("first_tied", "last_tied")}
    )


def with_lag_lead(
    numbered_df: DataFrame,
    within: Sequence[str],
    window_exprs: Mapping[str, Column],
    num_partitions: int,
) -> DataFrame:
    """Evaluate ``lag`` and ``lead`` with offset 1, ordered by ``position``, in groups of any size.

    Groups are split into blocks, and each block's boundary rows are copied to the adjacent block.
    """
    position = col("position")
    prev_row_block, current_block, next_row_block = (
        integer_divide(position + offset, NEIGHBOUR_BLOCK_ROWS) for offset in (-1, 0, 1)
    )
    block_window = Window.partitionBy(*within, "_block").orderBy(position)
    return (
        numbered_df.withColumn(
            "_block", explode(sequence(prev_row_block, next_row_block))
        )
        .repartition(num_partitions, *within, "_block")
        .withColumns(
            {name: expr.over(block_window) for name, expr in window_exprs.items()}
        )
        .filter(col("_block") == current_block)
        .drop("_block")
    )

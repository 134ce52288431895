"""Exact quantiles at any scale, without sorting or shuffling the values.

A log-scale histogram identifies the bin that contains the target rank. Only that bin is then split
into finer bins and recounted, until a single value remains. Each pass is a plain aggregation that
every task reduces to a few thousand counts, so skewed groups and heavily repeated values need no
special handling. Two passes resolve millions of values, and each additional pass multiplies that
by about ``FINE_BINS``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    greatest,
    inline,
    isnan,
    least,
    lit,
    log,
    signum,
    struct,
    try_divide,
    when,
)

from kerbside.functions.numbers import integer_divide
from kerbside.operators.joins import join_broadcast_or_salted
from kerbside.operators.reshape import spread
from kerbside.operators.sizing import coalesce_if_small
from kerbside.workspace import materialize

# The natural log of any finite, non-zero double's magnitude lies strictly between these bounds.
_LOG_FLOOR, _LOG_CEILING = -746, 710

# Log-scale bins per factor of e. The full range of doubles needs fewer than 190,000 bins.
COARSE_BINS = 64
FINE_BINS = 16_384

# A group's bracket with at most this many values is sorted in one task instead of split further.
TASK_VALUES = 200_000

RankRule = Callable[[Column], Column]


class Quantile(NamedTuple):
    """A target quantile and its allowed rank error, as a fraction of the value count."""

    probability: float
    relative_error: float = 0.0


class Bracket(NamedTuple):
    """An interval ``[low, high]`` of ``size`` values, preceded by ``before`` smaller values."""

    low: float
    high: float
    size: int
    before: int


class QuantileBrackets(NamedTuple):
    """Present and missing counts, and one bracket per quantile (none if there are no values)."""

    present: int
    missing: int
    brackets: list[Bracket]


def nearest_rank(probability: float) -> RankRule:
    """Build the rule ``ceil(probability * n)`` in integer arithmetic to avoid off-by-one errors."""
    fraction = Fraction(str(probability))
    ceil_offset = fraction.denominator - 1
    return lambda n: greatest(
        integer_divide(n * fraction.numerator + ceil_offset, fraction.denominator),
        lit(1),
    )


def _coarse_bin(value: Column) -> Column:
    """Return a non-decreasing log-scale bin index. Zero and each infinity get their own bin."""
    magnitude = least(log(F.abs(value)), lit(_LOG_CEILING)) - _LOG_FLOOR
    return when(~isnan(value), (signum(value) * magnitude * COARSE_BINS).cast("int"))


def _fine_bin(value: Column, low: Column, high: Column, is_small: Column) -> Column:
    """Split a bracket into equal-width bins, or one bin per distinct value if ``is_small``."""
    bin_index = floor(try_divide(value - low, high - low) * FINE_BINS)
    return when(is_small, value).otherwise(bin_index)


def _histogram(values: DataFrame, *bins: Column | str) -> DataFrame:
    return values.groupBy(*bins).agg(
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
        count("*").alias("size"),
    )


def _find_rank_bracket(rank: int, bins: Iterable[Row], before: int = 0) -> Bracket:
    for row in sorted(bins, key=lambda row: row.low):
        if rank <= before + row.size:
            return Bracket(row.low, row.high, row.size, before)
        before += row.size
    raise RuntimeError(
        "The input changed between two passes; store it before taking quantiles."
    )


def locate_quantiles(
    df: DataFrame, column: str, quantiles: Sequence[Quantile]
) -> QuantileBrackets:
    """Bracket the ``ceil(p * n)``-th smallest of the n values that are neither null nor NaN.

    Every value in a bracket is within the allowed rank error, so ``low`` equals ``high`` when that
    error is zero. ``df`` is scanned at most twice; any further passes read a materialized copy of
    the bracketed values. Only histograms of bounded size are collected to the driver.
    """
    values = df.select(col(column).cast("double").alias("_value"))
    coarse = _initial_brackets(
        _histogram(values, _coarse_bin(col("_value")).alias("_bin")), quantiles
    )
    return _refine_brackets(coarse, values, quantiles)


def _target_ranks(quantiles: Sequence[Quantile], present: int) -> list[int]:
    return [
        max(1, math.ceil(Fraction(str(q.probability)) * present)) for q in quantiles
    ]


def _initial_brackets(
    histogram: DataFrame, quantiles: Sequence[Quantile]
) -> QuantileBrackets:
    """Find the bins of an ungrouped coarse histogram that contain the target quantiles."""
    if not all(
        0 <= probability <= 1 and error >= 0 for probability, error in quantiles
    ):
        raise ValueError(
            f"Probabilities must lie in [0, 1] and errors be at least 0: {quantiles}"
        )
    histogram_rows = histogram.collect()
    bins = [row for row in histogram_rows if row["_bin"] is not None]
    present = sum(row.size for row in bins)
    brackets = (
        [_find_rank_bracket(rank, bins) for rank in _target_ranks(quantiles, present)]
        if present
        else []
    )
    return QuantileBrackets(
        present, sum(row.size for row in histogram_rows) - present, brackets
    )


def _refine_brackets(
    coarse: QuantileBrackets, values: DataFrame, quantiles: Sequence[Quantile]
) -> QuantileBrackets:
    """Narrow brackets to the allowed error. ``values`` only needs to cover unresolved brackets."""
    present, missing, brackets = coarse
    value = col("_value")
    ranks = _target_ranks(quantiles, present)
    while unresolved := {
        bracket
        for bracket, quantile in zip(brackets, quantiles)
        if bracket.low < bracket.high
        and bracket.size - 1 > quantile.relative_error * present
    }:
        values = values.filter(
            reduce(or_, (value.between(b.low, b.high) for b in unresolved))
        )
        if any(bracket.size > FINE_BINS for bracket in unresolved):
            values = materialize(values)
        bins = _histogram(values, coalesce(*map(_sub_bin, unresolved))).collect()
        brackets = [
            (
                _find_rank_bracket(
                    rank,
                    (row for row in bins if row.low >= bracket.low),
                    bracket.before,
                )
                if bracket in unresolved
                else bracket
            )
            for rank, bracket in zip(ranks, brackets)
        ]
    return QuantileBrackets(present, missing, brackets)


def _sub_bin(bracket: Bracket) -> Column:
    value = col("_value")
    low = lit(bracket.low)
    high = lit(bracket.high)
    fine_bin = _fine_bin(value, low, high, lit(bracket.size <= FINE_BINS))
    return when(
        value.between(low, high), struct(low.alias("bracket"), fine_bin.alias("step"))
    )


def _filter_bins_containing_rank(histogram: DataFrame) -> DataFrame:
    """Keep the bins that contain ``_rank`` and make it relative to the start of the bin."""
    rank_in_bin = col("_rank") - (col("_through") - col("size"))
    return (
        histogram.withColumn("_rank", rank_in_bin)
        .filter("_rank BETWEEN 1 AND size")
        .drop("_through")
    )


def _binned_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    values = df.select(*keys, col(column).cast("double").alias("_value")).dropna(
        subset="_value"
    )
    return values.withColumn("_bin", _coarse_bin(col("_value")))


def bracket_ranks_by_group(
    df: DataFrame, keys: Sequence[str], column: str, ranks: Mapping[str, RankRule]
) -> DataFrame:
    """Bracket the given ranks of each group to within 2% of their values, in one pass.

    Returns one row per group and named ``target``, with the group's size ``n`` and the bracket's
    ``low``, ``high`` and ``size``.
    """
    return _brackets_from_histogram(
        _histogram(_binned_values(df, keys, column), *keys, "_bin"), keys, ranks
    )


def _brackets_from_histogram(
    histogram: DataFrame, keys: Sequence[str], ranks: Mapping[str, RankRule]
) -> DataFrame:
    window = Window.partitionBy(*keys)
    histogram = histogram.withColumns(
        {
            "n": F.sum("size").over(window),
            "_through": F.sum("size").over(window.orderBy("_bin")),
        }
    )
    targets = [
        struct(lit(name).alias("target"), rule(col("n")).cast("long").alias("_rank"))
        for name, rule in ranks.items()
    ]
    return _filter_bins_containing_rank(histogram.select("*", inline(array(*targets))))


def _refine_group_brackets(
    brackets: DataFrame, values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    value = col("_value")
    low = col("low")
    high = col("high")
    candidates = join_broadcast_or_salted(
        values, brackets.filter(low < high), [*keys, "_bin"]
    )
    fine_bin = _fine_bin(value, low, high, col("size") <= TASK_VALUES).alias("_step")
    histogram = _histogram(
        candidates.filter(value.between(low, high)),
        *keys,
        "_bin",
        "n",
        "target",
        "_rank",
        fine_bin,
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*keys, "target").orderBy("_step")
    )
    refined = _filter_bins_containing_rank(
        histogram.withColumn("_through", cumulative_count)
    ).drop("_step")
    return refined.unionByName(brackets.filter(low == high))


def group_order_statistics(
    df: DataFrame, keys: Sequence[str], column: str, ranks: Mapping[str, RankRule]
) -> DataFrame:
    """Compute exact order statistics per group, returning ``keys``, ``n`` and a column per rank.

    Each rule maps a group's value count, excluding null and NaN, to a rank from 1 to n. Passes
    after the second read a materialized copy of the bracketed values. This scales to any number of
    groups, since only the indices of unresolved bins are collected to the driver.
    """
    brackets = bracket_ranks_by_group(df, keys, column, ranks)
    return _resolve_order_statistics(
        brackets, _binned_values(df, keys, column), keys, ranks
    )


def _resolve_order_statistics(
    brackets: DataFrame, values: DataFrame, keys: Sequence[str], ranks: Iterable[str]
) -> DataFrame:
    max_size = math.inf
    while max_size > TASK_VALUES:
        brackets = materialize(brackets)
        unresolved = coalesce_if_small(brackets).filter("low < high")
        max_size, unresolved_bins = unresolved.agg(
            F.max("size"), collect_set("_bin")
        ).first()
        if not unresolved_bins:
            break
        values = values.filter(f"_bin IN ({', '.join(map(str, unresolved_bins))})")
        if max_size > TASK_VALUES:
            values = materialize(
                join_broadcast_or_salted(
                    values, unresolved, [*keys, "_bin"], "left_semi"
                )
            )
        brackets = _refine_group_brackets(brackets, values, keys)
    return spread(
        brackets, [*keys, "n"], "target", "low", {name: name for name in ranks}
    )


def _in_unresolved_brackets(brackets: Iterable[Bracket], value: Column) -> Column:
    conditions = (value.between(b.low, b.high) for b in brackets if b.low < b.high)
    return reduce(or_, conditions, lit(False))


def _candidate_bins(
    histogram: DataFrame,
    keys: Sequence[str],
    ranks: Iterable[RankRule],
    trim_brackets: Sequence[Bracket],
) -> DataFrame:
    """Return the unresolved bins that may contain a trim bound or a target rank after trimming.

    Until the bounds are resolved, a group's count of values below each is known only to one bin.
    """
    low, high, size, (lower, upper) = (
        col("low"),
        col("high"),
        col("size"),
        trim_brackets,
    )
    window = Window.partitionBy(*keys)
    conditions = {
        "_least_below": high < lower.low,
        "_least_top": high <= upper.low,
        "_most_below": low < lower.high,
        "_most_top": low <= upper.high,
    }
    totals = {
        name: F.sum(size * cond.cast("int")).over(window)
        for name, cond in conditions.items()
    }
    totals["_through"] = F.sum(size).over(window.orderBy("_bin"))

    def get_rank_bound(rule: RankRule, case: str) -> Column:
        count_below = col(f"_{case}_below")
        count_to_upper = col(f"_{case}_top")
        return count_below + rule(greatest(count_to_upper - count_below, lit(1)))

    cumulative_count = col("_through")
    may_contain_rank = (
        (cumulative_count >= get_rank_bound(rule, "least"))
        & (cumulative_count - size < get_rank_bound(rule, "most"))
        for rule in ranks
    )
    is_candidate = _in_unresolved_brackets(trim_brackets, low) | (
        (low < high) & reduce(or_, may_contain_rank)
    )
    return histogram.withColumns(totals).filter(is_candidate).select(*keys, "_bin")


def trimmed_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    ranks: Mapping[str, RankRule],
    trim_quantiles: Sequence[Quantile],
) -> tuple[QuantileBrackets, Callable[[], DataFrame]]:
    """Compute two global quantiles and ``group_order_statistics`` of the values between them.

    Both share the same two scans of ``df``: one builds a histogram per group, and the other
    materializes the few bins that may contain a target value. No rank rule may grow faster than
    its input. The statistics are returned as a callable, so work that needs only the quantiles
    does not have to wait for them.
    """
    value = col("_value")
    low = col("low")
    high = col("high")
    values = df.select(*keys, col(column).cast("double").alias("_value"))
    values = values.withColumn("_bin", _coarse_bin(value))
    bin_counts = coalesce_if_small(materialize(_histogram(values, *keys, "_bin")))
    global_histogram = bin_counts.groupBy("_bin").agg(
        F.min(low).alias("low"), F.max(high).alias("high"), F.sum("size").alias("size")
    )
    coarse = _initial_brackets(global_histogram, trim_quantiles)
    histogram = bin_counts.filter("_bin IS NOT NULL")
    if not coarse.present:
        return coarse, partial(
            _resolve_order_statistics,
            _brackets_from_histogram(histogram, keys, ranks),
            values,
            keys,
            ranks,
        )

    bins = _candidate_bins(histogram, keys, ranks.values(), coarse.brackets)
    candidates = materialize(
        join_broadcast_or_salted(values, bins, [*keys, "_bin"], "left_semi")
    )
    refined = _refine_brackets(coarse, coalesce_if_small(candidates), trim_quantiles)
    lower_bound = refined.brackets[0].low
    upper_bound = refined.brackets[1].high
    trimmed_values = coalesce_if_small(candidates).filter(
        value.between(lower_bound, upper_bound)
    )
    interior_bins = histogram.filter(
        low.between(lower_bound, upper_bound)
        & ~_in_unresolved_brackets(coarse.brackets, low)
    )
    boundary_bins = _histogram(
        trimmed_values.filter(_in_unresolved_brackets(coarse.brackets, value)),
        *keys,
        "_bin",
    )
    trimmed_histogram = coalesce_if_small(interior_bins.union(boundary_bins))
    return refined, partial(
        _resolve_order_statistics,
        _brackets_from_histogram(trimmed_histogram, keys, ranks),
        trimmed_values,
        keys,
        ranks,
    )

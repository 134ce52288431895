import math
import random
import sys
from bisect import bisect_left, bisect_right

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.operators import quantiles
from kerbside.operators.cleaning import (
    drop_missing,
    trim,
    compute_trim_bounds,
    trim_groups,
)
from kerbside.operators.quantiles import (
    Quantile,
    group_order_statistics,
    locate_quantiles,
    nearest_rank,
)
from kerbside.sources.tables import local_table
from tests.support.compare import assert_rows

PERCENTS = (0, 1, 7, 50, 99, 100)
EXTREMES = [math.inf, sys.float_info.max, sys.float_info.min, 1e-323, 5e-324, 0.0]


def make_emissions_df(spark, values):
    return local_table(spark, [(value,) for value in values], "emissions double")


def reference_percentile(values, percent):
    sorted_values = sorted(v for v in values if v is not None and not math.isnan(v))
    return sorted_values[max(1, -(-percent * len(sorted_values) // 100)) - 1]


def assert_exact_quantiles(spark, values):
    target_quantiles = [Quantile(percent / 100) for percent in PERCENTS]
    result = locate_quantiles(
        make_emissions_df(spark, values), "emissions", target_quantiles
    )
    expected = [reference_percentile(values, percent) for percent in PERCENTS]
    assert [(b.low, b.high) for b in result.brackets] == list(zip(expected, expected))


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats() | st.floats(1, 1.01) | st.none(), max_size=300))
def test_quantiles_match_sorted_reference_for_arbitrary_doubles(spark, values):
    assert_exact_quantiles(spark, [1.0, *values])


def test_quantiles_preserve_order_of_extreme_values(spark):
    values = sorted([*EXTREMES, *(-value for value in EXTREMES)])
    target_quantiles = [
        Quantile((index + 0.5) / len(values)) for index in range(len(values))
    ]
    result = locate_quantiles(
        make_emissions_df(spark, values), "emissions", target_quantiles
    )
    assert [bracket.low for bracket in result.brackets] == values


def crowded(count):
    """Generate values clustered too tightly near 1 to be separated in a single binning pass."""
    rng = random.Random(count)
    return [1 + 0.5 ** rng.uniform(8, 52) for _ in range(count)]


def test_quantiles_of_clustered_values_are_refined_over_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "FINE_BINS", 256)
    assert_exact_quantiles(spark, crowded(2000))


def test_group_quantiles_are_refined_independently(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "FINE_BINS", 256)
    monkeypatch.setattr(quantiles, "TASK_VALUES", 256)
    groups = {
        "crowded": crowded(2000),
        "negative": [-value for value in crowded(900)],
        None: [3.0, None, math.nan, -math.inf, math.inf],
        "constant": [0.0] * 700,
        "single": [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("void", None)
    ]
    ranks = {f"p{percent}": nearest_rank(percent / 100) for percent in PERCENTS}
    df = local_table(spark, rows, "key string, value double")
    assert_rows(
        group_order_statistics(df, ["key"], "value", ranks).drop("n"),
        [
            (key, *(reference_percentile(values, p) for p in PERCENTS))
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize(
    "values, lo, hi, kept",
    [
        (range(1, 201), 2, 198, 197),
        ([0] * 20 + list(range(1, 81)), 0, 79, 99),
        ([1, None, math.nan, math.inf], 1, math.inf, 2),
        ([None, math.nan], None, None, 0),
    ],
)
def test_trim_bounds_are_inclusive_and_keep_ties(spark, values, lo, hi, kept):
    df = make_emissions_df(spark, values)
    bounds = compute_trim_bounds(df)
    assert (bounds.lo, bounds.hi, bounds.loaded, bounds.kept) == (
        lo,
        hi,
        len(values),
        kept,
    )
    assert trim(df, bounds).count() == kept


@pytest.mark.parametrize("error", [0.01, 0.001])
def test_approximate_bounds_contain_exact_bounds_within_relative_error(spark, error):
    rng = random.Random(3)
    values = sorted(rng.gauss(100, 8) for _ in range(20_000))
    bounds = compute_trim_bounds(make_emissions_df(spark, values), relative_error=error)
    lower_rank = bisect_left(values, bounds.lo) + 1
    upper_rank = bisect_right(values, bounds.hi)
    assert 200 - error * 20_000 <= lower_rank <= 200
    assert 19_800 <= upper_rank <= 19_800 + error * 20_000
    assert bounds.kept == upper_rank - lower_rank + 1


def test_drop_missing_removes_only_null_and_nan(spark):
    valid_df = drop_missing(
        make_emissions_df(spark, [1.0, math.nan, None, math.inf, 0.0])
    )
    assert_rows(valid_df, [(1.0,), (math.inf,), (0.0,)])


def test_groups_under_100_rows_are_not_trimmed(spark):
    rows = [("small", value) for value in range(99)] + [
        ("large", value) for value in range(1, 201)
    ]
    trimmed_df = trim_groups(
        local_table(spark, rows, "key string, emissions double"), ["key"]
    )
    assert_rows(
        trimmed_df.groupBy("key", "lo", "hi").count(),
        [("small", 0.0, 98.0, 99), ("large", 2.0, 198.0, 197)],
    )


def test_locate_quantiles_rejects_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="Probabilities"):
        locate_quantiles(make_emissions_df(spark, [1.0]), "emissions", [Quantile(1.5)])

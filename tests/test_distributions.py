import math
import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from kerbside.operators.boxes import (
    find_iqr_outliers,
    compute_bounds_and_quartiles,
    box_plot_stats,
)
from kerbside.operators.clipping import compute_sigma_clip_ranges
from kerbside.operators.density import kernel_density
from kerbside.operators.sampling import sample_per_group
from kerbside.operators.statistics import describe_groups, merge_group_stats
from kerbside.plans.analysis.charts import approx_violin_density
from kerbside.plans.analysis.facts import approx_quantile_bounds
from kerbside.plans.feed import statistics as feed
from kerbside.sources.tables import local_table
from tests.support.compare import assert_rows, group_values, sql_rows
from tests.support.tables import read_rows, record, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_grouped_df(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return local_table(spark, rows, "key string, emissions double")


def filter_finite(rows):
    return [
        row
        for row in rows
        if row["emissions"] is not None and math.isfinite(row["emissions"])
    ]


def assert_rank_within(value, sorted_values, probability, relative_error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = math.ceil(relative_error * len(sorted_values)) + 1
    assert min_rank <= max_rank, "not a value of the data"
    assert (
        min_rank - tolerance
        <= math.ceil(probability * len(sorted_values))
        <= max_rank + tolerance
    )


def test_whiskers_end_at_data_points_and_never_inside_iqr(spark):
    df = make_grouped_df(
        spark, {None: [*range(1, 10), 100, None], "lopsided": [0, 8, 8, 8], "one": [5]}
    )
    assert_rows(
        box_plot_stats(df, ["key"]),
        [
            (None, 10, 3.25, 5.5, 7.75, 1.0, 9.0, 1),
            ("lopsided", 4, 6.0, 8.0, 8.0, 6.0, 8.0, 1),
            ("one", 1, 5.0, 5.0, 5.0, 5.0, 5.0, 0),
        ],
    )
    assert_rows(
        find_iqr_outliers(df, ["key"]),
        [(None, 100.0, "high"), ("lopsided", 0.0, "low")],
    )


@pytest.mark.parametrize("spread", [0.001, 0.02, 3.0])
def test_bounds_and_trimmed_quartiles_match_numpy(spark, spread):
    rng = np.random.default_rng(3)
    values = np.sort(np.exp(rng.normal(0, spread, 3000)))
    groups = {
        "all": values,
        None: values[::7],
        "low": values[:60],
        "high": values[-50:],
    }
    groups |= {"gone": values[:2], "tied": np.full(40, values[1500])}
    sorted_values = np.sort(np.concatenate(list(groups.values())))
    lo, hi = (
        sorted_values[math.ceil(percent * len(sorted_values) / 100) - 1]
        for percent in (1, 99)
    )
    trimmed = {
        key: v[(v >= lo) & (v <= hi)] for key, v in groups.items() if key != "gone"
    }
    bounds, get_quartiles = compute_bounds_and_quartiles(
        make_grouped_df(spark, groups), ["key"]
    )
    assert (bounds.lo, bounds.hi) == (lo, hi)
    expected = [
        (key, len(v), *np.percentile(v, [25, 50, 75]).tolist())
        for key, v in trimmed.items()
    ]
    assert_rows(get_quartiles(), expected)


def test_merge_group_stats_is_numerically_stable_for_large_mean(spark):
    rows = [("all", i // 2, 1e9 + i) for i in range(9)] + [("one", 0, 3.0)]
    df = local_table(spark, rows, "key string, part int, emissions double")
    assert_rows(
        merge_group_stats(describe_groups(df, ["key", "part"]), ["key"]),
        [("all", 9, 9e9 + 36, 1e9 + 4, math.sqrt(7.5)), ("one", 1, 3.0, 3.0, None)],
    )


def test_kernel_density_integrates_to_one_and_requires_two_distinct_values(spark):
    rng = random.Random(1)
    groups = {
        "bell": [rng.gauss(0, 1) for _ in range(500)],
        "flat": [2.0] * 9,
        "one": [1.0],
    }
    curve = (
        kernel_density(make_grouped_df(spark, groups), ["key"])
        .orderBy("grid_index")
        .toPandas()
    )
    assert list(curve.key) == ["bell"] * 100
    assert curve.density.sum() * (curve.x[1] - curve.x[0]) == pytest.approx(
        1, abs=0.001
    )


def test_kernel_density_is_nan_only_for_group_with_infinite_value(spark):
    df = make_grouped_df(spark, {"spoilt": [1.0, math.inf], "sound": [1.0, 2.0]})
    for row in kernel_density(df, ["key"], points=5).collect():
        assert math.isnan(row.density) == (row.key == "spoilt")


def test_approx_violin_density_is_within_one_percent_of_exact_kde(spark, data_dir):
    curves = (
        approx_violin_density(spark, data_dir)
        .orderBy("grid_index")
        .toArrow()
        .to_pylist()
    )
    keys = ["pollutant", "year"]
    xs = group_values(curves, keys, "x")
    densities = group_values(curves, keys, "density")
    groups = group_values(sql_rows("clean_facts", data_dir), keys, "emissions")
    assert xs.keys() == {key for key, values in groups.items() if len(set(values)) > 1}
    for key in xs:
        values = np.array(groups[key])
        h = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min() - 2 * h, values.max() + 2 * h, 100)
        exact = np.exp(-(((grid[:, None] - values) / h) ** 2) / 2).mean(1) / (
            h * math.tau**0.5
        )
        np.testing.assert_allclose(xs[key], grid, rtol=1e-9, atol=1e-9 * h)
        np.testing.assert_allclose(densities[key], exact, rtol=0.01, atol=1e-5 / h)


def test_approx_quantile_bounds_are_within_rank_error(spark, data_dir):
    sorted_values = sorted(
        row["emissions"] for row in sql_rows("present_facts", data_dir)
    )
    rows = approx_quantile_bounds(spark, data_dir).collect()
    assert [row.n for row in rows] == [len(sorted_values)] * 4
    for row in rows:
        assert_rank_within(
            row.bound, sorted_values, row.probability, row.relative_error
        )


def test_trim_summary_is_exact_given_approx_bounds(spark, data_dir):
    records = read_rows(data_dir, "emission_records")
    records = [
        r
        for r in records
        if r["emissions"] is not None and not math.isnan(r["emissions"])
    ]
    summary_df = feed.approx_trim_summary(spark, data_dir)
    lo, hi = summary_df.select("lo", "hi").first()
    sorted_values = sorted(row["emissions"] for row in records)
    assert_rank_within(lo, sorted_values, 0.01, 0.0001)
    assert_rank_within(hi, sorted_values, 0.99, 0.0001)
    trimmed = [row for row in records if lo <= row["emissions"] <= hi]
    expected = []
    for key, values in group_values(
        trimmed, ["year", "pollutant"], "emissions"
    ).items():
        std = float(np.std(values, ddof=1)) if len(values) > 1 else None
        expected.append(
            (*key, lo, hi, len(values), sum(values), sum(values) / len(values), std)
        )
    assert_rows(summary_df, expected)


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    keys = ["pollutant", "vehicle_type", "year"]
    groups = group_values(
        filter_finite(read_rows(data_dir, "emission_records")), keys, "emissions"
    )
    stats_by_key = {
        row[:3]: row for row in feed.approx_box_stats(spark, data_dir).collect()
    }
    assert stats_by_key.keys() == groups.keys()
    for key, stats in stats_by_key.items():
        sorted_values = sorted(groups[key])
        assert (stats.n, stats.lowest, stats.highest) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for value, probability in (
            (stats.q1, 0.25),
            (stats.median, 0.5),
            (stats.q3, 0.75),
        ):
            assert_rank_within(value, sorted_values, probability, 0.001)


def test_approx_distinct_links_is_accurate_when_cardinality_exceeds_sketch_size(
    spark, tmp_path
):
    january = [record(n, 1.0, toid=f"link{n}") for n in range(40_000)]
    march = [
        record(-n, 1.0, received=3, toid=f"link{n}") for n in range(30_000, 60_000)
    ]
    edge_cases = [record(10**6, 1.0, toid="", pollutant=None)] * 2
    ignored = [
        record(10**7, 0.0),
        record(10**8, math.nan),
        record(10**9, 1.0, toid=None),
    ]
    data_dir = write_tables(
        tmp_path, files=3, emission_records=january + march + edge_cases + ignored
    )
    rows = feed.approx_distinct_links(spark, data_dir).collect()
    assert {(row.pollutant, row.month_start.month): row[2:] for row in rows} == {
        ("nox", 1): (
            40_000,
            pytest.approx(40_000, rel=0.03),
            pytest.approx(40_000, rel=0.03),
        ),
        ("nox", 3): (
            30_000,
            pytest.approx(30_000, rel=0.03),
            pytest.approx(60_000, rel=0.03),
        ),
        (None, 1): (2, 1, 1),
    }


def test_plot_sample_has_expected_size_and_preserves_group_distribution(
    spark, data_dir
):
    keys = ["pollutant", "year"]
    records = filter_finite(sql_rows("distinct_records", data_dir))
    sample = feed.plot_sample(spark, data_dir).toArrow().to_pylist()
    assert len({row["record_id"] for row in sample}) == len(sample)
    weights = group_values(sample, keys, "weight")
    for column in ("emissions", "record_id"):
        sampled_values = group_values(sample, keys, column)
        for key, values in group_values(records, keys, column).items():
            assert len(sampled_values[key]) == min(len(values), 500)
            assert sum(weights[key]) == pytest.approx(len(values))
            ecdfs = [
                np.searchsorted(np.sort(data), values, "right") / len(data)
                for data in (values, sampled_values[key])
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.13


def test_sample_per_group_ignores_row_order_and_duplicates(spark):
    input_df = spark.range(5000).selectExpr("id", "id < 4000 AS key")
    shuffled_df = input_df.union(input_df).repartition(7)
    samples = [
        sorted(sample_per_group(df, ["key"], "id", 20).collect())
        for df in (input_df, shuffled_df)
    ]
    assert samples[0] == samples[1]
    assert len(samples[0]) == 40


def reference_sigma_clip(values):
    inliers, iterations = np.array(values, float), 0
    while len(set(inliers)) > 1:
        log_values = np.log(inliers)
        inlier_mask = np.abs(log_values - log_values.mean()) <= 3 * log_values.std(
            ddof=1
        )
        if inlier_mask.all():
            break
        inliers = inliers[inlier_mask]
        iterations = iterations + 1
    return (
        len(values),
        len(inliers),
        iterations,
        float(inliers.min()),
        float(inliers.max()),
    )


def test_iterative_outlier_clip_matches_reference(spark, data_dir):
    records = [
        r
        for r in filter_finite(sql_rows("distinct_records", data_dir))
        if r["emissions"] > 0
    ]
    groups = group_values(records, feed.OUTLIER_GROUP_KEYS, "emissions")
    expected = [(*key, *reference_sigma_clip(values)) for key, values in groups.items()]
    assert_rows(feed.iterative_outlier_clip(spark, data_dir), expected)


@pytest.mark.parametrize("bins", [4096, 3])
def test_sigma_clip_is_exact_regardless_of_bin_count(spark, bins):
    rng = np.random.default_rng(2)
    groups = {
        "heavy tails": np.exp(rng.standard_t(3, 4000)).tolist(),
        "one at a time": [1.0] * 40 + [math.exp(2.5**power) for power in range(-12, 7)],
        "within one bin": rng.uniform(1.00001, 1.00002, 50).tolist(),
        None: [0.1] * 30,
        "single": [7.0],
    }
    expected = [(key, *reference_sigma_clip(values)) for key, values in groups.items()]
    assert_rows(
        compute_sigma_clip_ranges(
            make_grouped_df(spark, groups), ["key"], "emissions", bins=bins
        ),
        expected,
    )

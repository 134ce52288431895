"""Model tests. Predictions are evaluated on held-out links."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbside.models import imputation
from kerbside.models.anomalies import link_anomaly_scores
from kerbside.models.imputation import missing_value_imputation, suspect_cells
from kerbside.models.profiles import link_profile_clusters
from kerbside.models.projection import projection_model
from kerbside.models.road_class import road_class_prediction
from tests.support.compare import assert_rows, run_sql
from tests.support.tables import write_tables


@pytest.fixture(scope="module")
def cells(sample_dir):
    return run_sql("cell_tonnes", sample_dir).df()


@pytest.fixture(scope="module")
def complete_link(cells):
    cell_counts = cells.groupby("toid").size()
    return cell_counts[cell_counts == 180].index[0]


def copy_with_table_rewrite(sample_dir, output_dir, table_name, transform):
    """Copy the sample tables, applying ``transform`` to the rows of ``table_name``."""
    for name in ("link_inventory", "road_links", "unit_factors"):
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        if name == table_name:
            table = pa.Table.from_pylist(transform(table.to_pylist()), table.schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def copy_with_link_change(sample_dir, output_dir, table_name, toid, get_overrides):
    """Copy the sample tables, updating one link's rows with the fields from ``get_overrides``."""

    def update_link_rows(rows):
        return [
            row | get_overrides(row) if row["toid"] == toid else row for row in rows
        ]

    return copy_with_table_rewrite(sample_dir, output_dir, table_name, update_link_rows)


def nox_row(toid, **measures):
    return {
        "toid": toid,
        "pollutant": "nox",
        "emissions_units": "tonnes/year",
    } | measures


def test_clusters_are_compact_and_centroids_are_written(
    spark, sample_dir, cells, tmp_path
):
    assignments = (
        link_profile_clusters(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("toid")
    )
    sums = cells.query("pollutant == 'nox' and year == 2019").pivot_table(
        "tonnes", "toid", "vehicle_type", "sum", fill_value=0
    )
    profiles = sums.div(sums.sum(axis=1), axis=0).dropna()
    assert sorted(assignments.index) == sorted(profiles.index)
    assignments = assignments.loc[profiles.index]
    centroids = profiles.groupby(assignments.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    expected_distances = distances[range(len(assignments)), assignments.cluster]
    np.testing.assert_allclose(assignments.distance, expected_distances, atol=1e-9)
    assert (distances.argmin(axis=1) == assignments.cluster).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()
    saved_centroids = (
        pd.read_parquet(tmp_path / "mean_profiles.parquet")
        .set_index("cluster")
        .sort_index()
    )
    np.testing.assert_allclose(
        saved_centroids[centroids.columns], centroids, atol=1e-12
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_projection_has_low_error_and_beats_constant_ratio_baseline(
    spark, data_root, scale
):
    predictions = projection_model(spark, str(data_root / scale)).toPandas()
    error = np.log(predictions.predicted_2030 / predictions.tonnes_2030).abs().median()
    log_ratios = np.log(predictions.tonnes_2030 / predictions.tonnes_2019)
    assert error <= 0.25
    assert (
        len(predictions) < 2000
        or error <= 0.85 * (log_ratios - log_ratios.median()).abs().median()
    )


def test_projection_learns_district_effects_at_high_cardinality(spark, tmp_path):
    ratios = {
        f"{district}-{n}": 1 + district % 2
        for district in range(2600)
        for n in range(12)
    }
    data_dir = write_tables(
        tmp_path,
        link_inventory=[
            nox_row(t, road_taxi_2019=1.0, road_taxi_2030=ratios[t]) for t in ratios
        ],
        road_links=[{"toid": toid, "district": toid.split("-")[0]} for toid in ratios],
    )
    predictions = projection_model(spark, data_dir).toPandas()
    errors = np.log(predictions.predicted_2030 / predictions.tonnes_2030)
    baseline_error = np.log(2) / 2
    assert (errors.abs() < 0.95 * baseline_error).mean() > 0.99


def test_projection_has_no_target_leakage(spark, sample_dir, complete_link, tmp_path):
    def triple_targets(row):
        return {
            name: 3 * value for name, value in row.items() if name.endswith("_2030")
        }

    modified_dir = copy_with_link_change(
        sample_dir, tmp_path, "link_inventory", complete_link, triple_targets
    )
    before, after = (
        projection_model(spark, data_dir).where(f"toid = '{complete_link}'").first()
        for data_dir in (sample_dir, modified_dir)
    )
    assert after.tonnes_2030 == pytest.approx(3 * before.tonnes_2030)
    assert after.predicted_2030 == pytest.approx(before.predicted_2030)


def test_road_class_prediction_is_accurate_without_label_leakage(
    spark, sample_dir, complete_link, tmp_path
):
    predictions = road_class_prediction(spark, sample_dir).toPandas().set_index("toid")
    labelled = predictions.dropna(subset="road_class")
    baseline_error = 1 - labelled.road_class.value_counts(normalize=True).max()
    assert predictions.predicted_class.isin(labelled.road_class).all()
    assert (
        labelled.predicted_class != labelled.road_class
    ).mean() <= baseline_error / 4

    modified_dir = copy_with_link_change(
        sample_dir,
        tmp_path,
        "road_links",
        complete_link,
        lambda row: {"road_class": "canal"},
    )
    new_predictions = (
        road_class_prediction(spark, modified_dir).toPandas().set_index("toid")
    )
    assert (
        new_predictions.predicted_class[complete_link]
        == predictions.predicted_class[complete_link]
    )


def test_road_class_prediction_uses_only_labels_from_other_links(spark, tmp_path):
    toids = [f"link{i}" for i in range(12)]
    data_dir = write_tables(
        tmp_path,
        link_inventory=[nox_row(toid, road_taxi_2019=1.0) for toid in toids],
        road_links=[
            {"toid": toids[0], "road_class": "local"},
            *({"toid": t} for t in toids[1:]),
        ],
    )
    expected = [
        (toids[0], "local", None),
        *((toid, None, "local") for toid in toids[1:]),
    ]
    assert_rows(road_class_prediction(spark, data_dir), expected)


def test_imputed_values_are_close_to_observed_values(spark, sample_dir, cells):
    keys = ["toid", "pollutant", "vehicle_type", "year"]
    imputed = (
        missing_value_imputation(spark, sample_dir)
        .toPandas()
        .set_index(keys)
        .sort_index()
    )
    assert len(imputed) == 45 * cells.groupby(keys[:2]).ngroups
    np.testing.assert_allclose(
        imputed.observed.dropna(), cells.groupby(keys).tonnes.mean()
    )
    positive = imputed[imputed.observed > 0]
    assert (positive.estimate / positive.observed - 1).abs().median() <= 0.1
    assert (imputed[imputed.observed == 0].estimate == 0).mean() >= 0.95


@pytest.mark.parametrize("value", [1e6, 0.0, None])
def test_imputation_has_no_target_leakage(
    spark, sample_dir, complete_link, tmp_path, value
):
    def corrupt_cell(row):
        return {"road_taxi_2025": value} if row["pollutant"] == "nox" else {}

    modified_dir = copy_with_link_change(
        sample_dir, tmp_path, "link_inventory", complete_link, corrupt_cell
    )
    cell_filter = f"(toid, pollutant, vehicle_type, year) = ('{complete_link}', 'nox', 'taxi', 2025)"
    before, after = (
        missing_value_imputation(spark, data_dir).where(cell_filter).first()
        for data_dir in (sample_dir, modified_dir)
    )
    assert after.observed != before.observed
    assert after.estimate == pytest.approx(before.estimate, rel=1e-12)


def test_unit_error_flags_only_affected_cell(
    spark, sample_dir, complete_link, tmp_path
):
    def convert_to_kg(row):
        return (
            {"road_taxi_2019": 1000 * row["road_taxi_2019"]}
            if row["pollutant"] == "nox"
            else {}
        )

    modified_dir = copy_with_link_change(
        sample_dir, tmp_path, "link_inventory", complete_link, convert_to_kg
    )
    before, after = (
        {row[:4] for row in suspect_cells(spark, data_dir).collect()}
        for data_dir in (sample_dir, modified_dir)
    )
    assert len(before) < 50
    assert after - before == {(complete_link, "nox", "taxi", 2019)}


def test_anomaly_score_detects_outlier_cell_but_ignores_uniform_scaling(
    spark, sample_dir, complete_link, tmp_path
):
    def score_link(get_overrides):
        modified_dir = copy_with_link_change(
            sample_dir, tmp_path, "link_inventory", complete_link, get_overrides
        )
        scores = link_anomaly_scores(spark, modified_dir).toPandas().set_index("toid")
        return scores.assign(percentile=scores.score.rank(pct=True)).loc[complete_link]

    baseline = score_link(lambda row: {})
    scaled = score_link(
        lambda row: {name: 50 * row[name] for name in row if name.startswith("road_")}
    )
    outlier = score_link(
        lambda row: {"road_car_diesel_2025": 1000 * row["road_car_diesel_2025"]}
    )
    assert scaled.score == pytest.approx(baseline.score, rel=0.05)
    assert baseline.percentile < 0.95 < outlier.percentile
    assert (outlier.oddest_vehicle_type, outlier.oddest_year) == ("car_diesel", 2025)
    assert 300 < outlier.times_expected < 3000


def test_unexpected_nonzero_value_is_flagged_with_high_anomaly_score(
    spark, sample_dir, complete_link, tmp_path
):
    def inject_electric_car_nox(row):
        return {"road_car_electric_2025": 1e6} if row["pollutant"] == "nox" else {}

    modified_dir = copy_with_link_change(
        sample_dir, tmp_path, "link_inventory", complete_link, inject_electric_car_nox
    )
    suspect_ratios = {
        row[:4]: row.times_expected
        for row in suspect_cells(spark, modified_dir).collect()
    }
    assert suspect_ratios[complete_link, "nox", "car_electric", 2025] == np.inf
    scores = link_anomaly_scores(spark, modified_dir).toPandas().set_index("toid")
    assert scores.score.rank(pct=True)[complete_link] > 0.99
    assert scores.oddest_vehicle_type[complete_link] == "car_electric"


def test_unit_error_in_smallest_ring_road_section_is_flagged(
    spark, sample_dir, cells, tmp_path
):
    ring_key = nox_row(cells.toid.mode()[0])

    def inject_unit_error(rows):
        sections = [
            r
            for r in rows
            if r | ring_key == r and 0 < (r["road_taxi_2019"] or 0) < np.inf
        ]
        min(sections, key=lambda row: row["road_taxi_2019"])["road_taxi_2019"] *= 1000
        return rows

    modified_dir = copy_with_table_rewrite(
        sample_dir, tmp_path, "link_inventory", inject_unit_error
    )
    cell_filter = f"(toid, pollutant, vehicle_type, year) = ('{ring_key['toid']}', 'nox', 'taxi', 2019)"
    before, after = (
        suspect_cells(spark, d).where(cell_filter).count()
        for d in (sample_dir, modified_dir)
    )
    assert after == before + 1


def test_anomaly_scores_are_unaffected_by_duplicates_and_pollutant_variants(
    spark, sample_dir, cells, tmp_path
):
    def add_duplicates_and_variants(rows):
        variant_rows = [
            r | {"pollutant": " NOx"} if r["pollutant"] == "nox" else r for r in rows
        ]
        return variant_rows + rows[::7]

    scores = link_anomaly_scores(spark, sample_dir).select("toid", "score").collect()
    modified_dir = copy_with_table_rewrite(
        sample_dir, tmp_path, "link_inventory", add_duplicates_and_variants
    )
    assert_rows(
        link_anomaly_scores(spark, modified_dir).select("toid", "score"), scores
    )
    assert {row.toid for row in scores} == set(cells.toid)


def test_models_return_valid_output_for_edge_cases_and_single_link(
    spark, awkward_dir, tmp_path
):
    single_link = nox_row("a", road_taxi_2019=2.0, road_taxi_2030=1.0)
    for data_dir in (awkward_dir, write_tables(tmp_path, link_inventory=[single_link])):
        for job, column in {
            link_profile_clusters: "distance",
            projection_model: "predicted_2030",
            missing_value_imputation: "estimate",
            link_anomaly_scores: "score",
        }.items():
            values = job(spark, data_dir).toPandas()[column]
            assert len(values) and np.isfinite(values).all() and (values >= 0).all()
    classes = road_class_prediction(spark, awkward_dir).toPandas().predicted_class
    assert classes.isin(["local", "primary"]).all()


def test_large_batch_imputation_peak_memory_is_under_twice_output_size(monkeypatch):
    rng = np.random.default_rng(0)

    def make_link(index):
        cells = rng.choice([None, 0.0, *rng.random(5)], (1 + index % 4, 45)).tolist()
        return [
            {"fold": index % 2, "substance": n, "tonnes": row}
            for n, row in enumerate(cells)
        ]

    links = pa.array([make_link(i) for i in range(6000)])
    vehicle_types = np.arange(45) // 3
    model = (
        rng.normal(size=(2, 4, 45)),
        rng.random((2, 4, 45)),
        vehicle_types[:, None] == vehicle_types,
    )
    tracemalloc.start()
    try:
        chunked = imputation._estimate_batch(links, *model)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * chunked.nbytes
    monkeypatch.setattr(imputation, "BLOCK_LINKS", len(links))
    unchunked = imputation._estimate_batch(links, *model)
    assert chunked.value_lengths() == links.value_lengths()
    np.testing.assert_allclose(
        chunked.flatten().flatten(), unchunked.flatten().flatten(), rtol=1e-12
    )

import math
import random
from decimal import ROUND_HALF_EVEN

import pytest
from pyspark.sql.functions import col

from kerbside.functions.names import (
    header_vehicle_type,
    header_year,
    normalise_pollutant,
)
from kerbside.functions.numbers import parse_number, row_total, sum_rounded
from kerbside.plans.feed.publishing import format_measures
from kerbside.schema import find_measures
from kerbside.sources.tables import local_table
from tests.support.compare import assert_rows, round_half_up
from tests.support.tables import record, write_tables

HEADERS = [
    ("Road_Non-TfL-Bus-or-Coach_2025", "Non-TfL-Bus-or-Coach", 2025),
    ("Road_Heavy_Goods_2030", "Heavy_Goods", 2030),
    ("Road_2019", "", 2019),
    ("Road_", "", None),
    ("Road_Vélo_ 007 ", "Vélo", 7),
    ("Road_Taxi_n/a", "Taxi", None),
    ("Road_Taxi_２０１９", "Taxi", None),
    ("Road_Taxi_2019\n", "Taxi", None),
    ("Road_Taxi_1234567890", "Taxi", None),
]


def texts(spark, values):
    return local_table(spark, [(value,) for value in values], "text string")


def test_column_names_and_header_cells_parse_identically(spark):
    names = [header for header, _, _ in HEADERS]
    text_col = col("text")
    assert find_measures([*names, "road_Taxi_2019", "Roadside"], "Road_") == HEADERS
    parsed_df = texts(spark, names).select(
        text_col, header_vehicle_type(text_col), header_year(text_col)
    )
    assert_rows(parsed_df, HEADERS)


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_number_accepts_only_standard_numeric_formats(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    valid_cases = {
        " .5 ": 0.5,
        "7.": 7.0,
        "+1E-3": 0.001,
        "-1e999": -math.inf,
        "NaN": math.nan,
    }
    cases = valid_cases | dict.fromkeys(
        ["3d", "1f", "inf", "0x1p3", "1,5", "1 2", "", None]
    )
    assert_rows(texts(spark, cases).select("text", parse_number("text")), cases.items())


def test_pollutant_names_are_normalised(spark):
    cases = {
        "PM2.5": "pm25",
        " pm2,5": "pm25",
        "CO₂": "co2",
        "É?": None,
        "": None,
        None: None,
    }
    actual_df = texts(spark, cases).select("text", normalise_pollutant(col("text")))
    assert_rows(actual_df, cases.items())


def test_format_measures_matches_decimal_arithmetic(spark, tmp_path):
    rng = random.Random(6)
    values = [
        0.125,
        1.005,
        2.5,
        3.5,
        2.495,
        -0.004,
        -0.005,
        -0.5,
        -0.0,
        1234.5,
        1e15,
        -1e22,
        1e300,
    ]
    values += [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(12), 3) for _ in range(5000)
    ]
    expected = []
    for value in values:
        rounded = round_half_up(value) or round_half_up(0.0)
        rounded_int = int(rounded.to_integral_value(ROUND_HALF_EVEN))
        expected.append((value, float(rounded), f"{rounded:,f}", str(rounded_int)))
    expected += [
        (value, None, None, None) for value in (None, math.nan, math.inf, -math.inf)
    ]
    records = [record(record_id, row[0]) for record_id, row in enumerate(expected)]
    formatted_df = format_measures(
        spark, write_tables(tmp_path, emission_records=records)
    )
    assert_rows(
        formatted_df, [(record_id, *row) for record_id, row in enumerate(expected)]
    )


def test_sum_rounded_avoids_floating_point_error(spark):
    rows = [("exact", 0.1), ("exact", 0.2), ("endless", 1.0), ("endless", math.inf)]
    sums_df = (
        local_table(spark, rows, "key string, sum double")
        .groupBy("key")
        .agg(sum_rounded("sum"))
    )
    assert dict(sums_df.collect()) == {"exact": 0.3, "endless": math.inf}


def test_row_total_is_null_only_when_all_inputs_are_null(spark):
    df = local_table(
        spark, [(1.0, 2.0), (None, 0.0), (None, None)], "`a-1` double, b double"
    )
    assert_rows(df.select(row_total(["a-1", "b"])), [(3.0,), (0.0,), (None,)])


def test_format_measures_uses_shortest_decimal_repr_for_large_values(spark, tmp_path):
    records = [record(1, 2e23), record(2, -1.2345678901234568e20), record(3, 1e300)]
    formatted_df = format_measures(
        spark, write_tables(tmp_path, emission_records=records)
    )
    assert_rows(
        formatted_df.select("total_label", "cell_label"),
        [
            (f"{n:,}.00", str(n))
            for n in (2 * 10**23, -12345678901234568 * 10**4, 10**300)
        ],
    )

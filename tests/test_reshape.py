from pyspark.sql.types import StructType

from kerbside.operators.reshape import (
    conform_to_schema,
    unpivot_measures,
    unpivot_types,
    unpivot_years,
)
from kerbside.plans.analysis.facts import build_class_facts, read_facts
from kerbside.plans.network.tonnes import InventoryTonnes
from kerbside.schema import DECLARED_SCHEMA, class_measures, find_measures
from kerbside.sources.tables import local_table
from tests.support.compare import assert_rows

WIDE_SCHEMA = (
    "toid string, pollutant string, emissions_units string, `road_e-bike_2040` double, "
    "`road_it's.odd_2040` int, `road_it's.odd_2050` double, road_total_2040 double, "
    "roadside_note string"
)
ROW = ("a", None, "t", 1.5, 2, None, 3.5, "note")


def scanned_columns(df):
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return {
        name
        for i in range(scans.size())
        for name in scans.apply(i).schema().fieldNames()
    }


def test_declared_schema_orders_columns_by_class_then_year():
    assert len(DECLARED_SCHEMA) == 36
    assert DECLARED_SCHEMA.names[5:7] == [
        "Road_Car-Diesel_2030",
        "Road_Car-Electric_2019",
    ]


def test_build_class_facts_infers_classes_and_years_and_excludes_totals(spark):
    assert_rows(
        build_class_facts(local_table(spark, [ROW], WIDE_SCHEMA)),
        [
            ("a", None, "t", 2040, "e-bike", 1.5),
            ("a", None, "t", 2040, "it's.odd", 2.0),
            ("a", None, "t", 2050, "it's.odd", None),
        ],
    )


def test_unpivot_without_measure_columns_returns_no_rows(spark):
    df = local_table(spark, [ROW], WIDE_SCHEMA)
    assert (
        unpivot_measures(df, find_measures(df.columns, "rail_"), ["toid"]).collect()
        == []
    )


def test_unpivot_fills_missing_class_year_with_null(spark):
    df = local_table(spark, [ROW], WIDE_SCHEMA.replace(" int,", " double,"))
    measures = class_measures(df.columns)
    assert_rows(unpivot_years(df, measures, []), [(2040, 1.5, 2.0), (2050, None, None)])
    assert_rows(
        unpivot_types(df, measures, []),
        [("e-bike", 1.5, None), ("it's.odd", 2.0, None)],
    )


def test_conform_to_schema_matches_by_name_and_nulls_missing_or_invalid_values(spark):
    df = local_table(
        spark, [("1.5", "n/a", "x")], "`a-b` string, year string, extra string"
    )
    target_schema = StructType.fromDDL("year int, absent double, `a-b` double")
    assert conform_to_schema(df, target_schema).schema == target_schema
    assert_rows(conform_to_schema(df, target_schema), [(None, None, 1.5)])


def test_scans_prune_unused_columns(spark, sample_dir):
    fact_cols = scanned_columns(
        read_facts(spark, sample_dir).select("year", "emissions")
    )
    assert len(fact_cols) == 45 and all(name.startswith("road_") for name in fact_cols)
    year_cols = scanned_columns(
        InventoryTonnes.read(spark, sample_dir).in_years(2019).year_rows()
    )
    assert {name[-4:] for name in year_cols if name.startswith("road")} == {"2019"}

"""Reshape between wide tables, whose column names encode dimensions, and long tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from kerbside.functions.names import label_at, measure_array, measure_labels, quoted
from kerbside.schema import Measure, measure_years, vehicle_types


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name. Missing columns and failed casts become null."""
    existing = set(df.columns)
    return df.selectExpr(
        *(
            f"try_cast({quoted(field.name) if field.name in existing else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )


def unpivot_measures(
    df: DataFrame,
    measures: Sequence[Measure],
    id_columns: Sequence[str],
    value_column: str = "emissions",
    name: str | None = None,
) -> DataFrame:
    """Unpivot each measure into a row of ``id_columns``, ``year``, ``vehicle_type`` and its value.

    Null values are kept. If set, ``name`` adds a column holding the measure name. Only the values
    are exploded and the dimensions are looked up by index, so unused dimension columns can be
    pruned.
    """
    exploded = df.select(
        *id_columns, posexplode(measure_array(measures)).alias("_index", "_cell")
    )
    index = col("_index")
    name_columns = (
        [label_at([m.column for m in measures], index, "string").alias(name)]
        if name
        else []
    )
    labels = (
        label.alias(key) for key, label in measure_labels(measures, index).items()
    )
    return exploded.select(
        *id_columns, *name_columns, *labels, col("_cell").alias(value_column)
    )


def _unpivot_grid(
    df: DataFrame,
    id_columns: Sequence[str],
    grid: list[list[str | None]],
    names: Sequence[str],
) -> DataFrame:
    """Stack the columns named in ``grid``, one output row per grid row, numbered by ``_index``."""
    row_exprs = (
        ", ".join(
            [str(index), *(quoted(c) if c else "CAST(NULL AS double)" for c in row)]
        )
        for index, row in enumerate(grid)
    )
    aliases = ", ".join(map(quoted, ["_index", *names]))
    return df.select(
        *id_columns, expr(f"stack({len(grid)}, {', '.join(row_exprs)}) AS ({aliases})")
    )


def unpivot_years(
    df: DataFrame, measures: Sequence[Measure], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot each year into a row of ``id_columns``, ``year`` and one column per vehicle type.

    This lets a link's vehicle classes be summed or compared within a row, without a shuffle.
    """
    types = vehicle_types(measures)
    years = measure_years(measures)
    columns = {(m.vehicle_type, m.year): m.column for m in measures}
    unpivoted = _unpivot_grid(
        df, id_columns, [[columns.get((t, y)) for t in types] for y in years], types
    )
    year = label_at(years, col("_index"), "int")
    return unpivoted.withColumn("_index", year).withColumnRenamed("_index", "year")


def unpivot_types(
    df: DataFrame, measures: Sequence[Measure], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot each class into a row of ``id_columns``, ``vehicle_type`` and one column per year."""
    types = vehicle_types(measures)
    years = measure_years(measures)
    columns = {(m.vehicle_type, m.year): m.column for m in measures}
    grid = [[columns.get((t, y)) for y in years] for t in types]
    unpivoted = _unpivot_grid(df, id_columns, grid, [str(year) for year in years])
    vehicle_type = label_at(types, col("_index"), "string")
    return unpivoted.withColumn("_index", vehicle_type).withColumnRenamed(
        "_index", "vehicle_type"
    )


def spread(
    df: DataFrame,
    index: Sequence[str],
    pivot_column: str,
    value_column: str,
    columns: Mapping[Any, str],
    unmapped_column: str | None = None,
) -> DataFrame:
    """Pivot a table with at most one row per cell. ``columns`` maps pivot keys to column names.

    Missing cells are null. Rows with unmapped keys are not pivoted, but their index still appears
    in the output. If ``unmapped_column`` is set, their keys and values are collected into it.
    """
    keys = col(pivot_column)
    values = col(value_column)
    aggs = [
        F.max(when(keys == key, values)).alias(name) for key, name in columns.items()
    ]
    if unmapped_column:
        unmapped = when(keys.isNull() | ~keys.isin(*columns), struct(keys, values))
        aggs.append(sort_array(collect_list(unmapped)).alias(unmapped_column))
    return df.groupBy(*index).agg(*aggs)


def collect_sorted_arrays(
    df: DataFrame, keys: Sequence[str], order: str, *values: str
) -> DataFrame:
    """Collect ``order`` and ``values`` into arrays sorted by ``order``. Groups must be small."""
    sorted_structs = sort_array(collect_list(struct(order, *values)))
    return df.groupBy(*keys).agg(
        *(sorted_structs[name].alias(name) for name in (order, *values))
    )

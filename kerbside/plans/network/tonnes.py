"""The inventory converted to tonnes per year and aggregated to the grains the network jobs need."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, transform, when

from kerbside.functions.names import measure_array, normalise_pollutant, quoted
from kerbside.functions.numbers import is_non_negative
from kerbside.operators.joins import broadcast_if_small
from kerbside.operators.reshape import unpivot_years
from kerbside.schema import Measure, class_measures, measure_years, vehicle_types
from kerbside.sources.tables import read_table

LINK_KEYS = ("toid", "pollutant")


# Values are converted inside the aggregates, where Spark compiles each expression separately. A
# single projection would generate a method too large for the JVM to JIT-compile.
def _is_valid_sql(measure: Measure) -> str:
    return f"({quoted(measure.column)} >= 0 AND {quoted(measure.column)} < double('Infinity'))"


def _to_tonnes_sql(measure: Measure, default_sql: str = "NULL") -> str:
    return f"if({_is_valid_sql(measure)}, {quoted(measure.column)} * factor, {default_sql})"


def _total(measures: Sequence[Measure]) -> Column:
    row_sum_sql = " + ".join(_to_tonnes_sql(measure, "0D") for measure in measures)
    return expr(
        f"sum(if({' OR '.join(map(_is_valid_sql, measures))}, {row_sum_sql}, NULL))"
    )


@dataclass(frozen=True)
class InventoryTonnes:
    """The inventory's finite, non-negative values, converted to tonnes by each row's unit factor.

    The table stays wide until after aggregation, so a shuffle moves one row per link and pollutant
    rather than one per value, and partial aggregation combines a skewed link's rows beforehand.
    """

    rows: DataFrame
    measures: Sequence[Measure]

    @classmethod
    def convert(cls, inventory: DataFrame, unit_factors: DataFrame) -> InventoryTonnes:
        """Join the unit factors, dropping rows without a link, a pollutant or a known unit."""
        keyed_rows = inventory.filter("toid IS NOT NULL AND pollutant IS NOT NULL")
        rows = keyed_rows.join(broadcast_if_small(unit_factors), "emissions_units")
        return cls(rows, class_measures(inventory.columns))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> InventoryTonnes:
        inventory = read_table(spark, data_dir, "link_inventory")
        return cls.convert(inventory, read_table(spark, data_dir, "unit_factors"))

    @property
    def vehicle_types(self) -> list[str]:
        return vehicle_types(self.measures)

    @property
    def years(self) -> list[int]:
        return measure_years(self.measures)

    def of_pollutants(self, *pollutants: str) -> InventoryTonnes:
        return replace(self, rows=self.rows.filter(col("pollutant").isin(*pollutants)))

    def tidied(self) -> InventoryTonnes:
        """Normalise pollutant names, then deduplicate the rows."""
        pollutant = coalesce(normalise_pollutant(col("pollutant")), lit(""))
        measure_cols = (quoted(measure.column) for measure in self.measures)
        rows = self.rows.select(
            "toid", pollutant.alias("pollutant"), "factor", *measure_cols
        )
        return replace(self, rows=rows.distinct())

    def in_years(self, *years: int) -> InventoryTonnes:
        """Keep only the given years. Columns for other years are pruned from the scan."""
        return replace(self, measures=[m for m in self.measures if m.year in years])

    def cell_array(self) -> Column:
        """Return each row's measures as an array of tonnes, with null for invalid values."""
        values = measure_array(self.measures)
        factor = col("factor")
        return transform(
            values, lambda value: when(is_non_negative(value), value * factor)
        )

    def wide(self, keys: Sequence[str] = LINK_KEYS, function: str = "sum") -> DataFrame:
        """Aggregate every measure by ``keys``. A measure with no valid values is null."""
        agg_exprs = (
            f"{function}({_to_tonnes_sql(m)}) AS {quoted(m.column)}"
            for m in self.measures
        )
        return self.rows.groupBy(*keys).agg(*map(expr, agg_exprs))

    def class_columns(self) -> DataFrame:
        """Return one row per link, pollutant and ``year``, with a column per vehicle type."""
        return unpivot_years(self.wide(), self.measures, LINK_KEYS)

    def year_columns(self) -> DataFrame:
        """Sum all classes into ``tonnes_<year>`` per link and pollutant; null if none is valid."""
        year_totals = (
            _total(self.in_years(year).measures).alias(f"tonnes_{year}")
            for year in self.years
        )
        return self.rows.groupBy(*LINK_KEYS).agg(*year_totals)

    def year_rows(self) -> DataFrame:
        """Return total ``tonnes`` per link, pollutant and ``year``, dropping null totals."""
        year_measures = [
            Measure(f"tonnes_{year}", "tonnes", year) for year in self.years
        ]
        return unpivot_years(self.year_columns(), year_measures, LINK_KEYS).filter(
            "tonnes IS NOT NULL"
        )

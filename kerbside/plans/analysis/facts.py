"""Unpivot the wide inventory into a long-format fact table and clean it."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from kerbside.operators.boxes import QuartilesProvider, compute_bounds_and_quartiles
from kerbside.operators.cleaning import (
    TRIM_QUANTILES,
    TrimBounds,
    trim,
    compute_trim_bounds,
)
from kerbside.operators.quantiles import Quantile, locate_quantiles
from kerbside.operators.reshape import unpivot_measures
from kerbside.schema import ID_COLUMNS, class_measures, find_measures
from kerbside.sources.tables import local_table, read_table

log = logging.getLogger(__name__)

VIEW_NAME = "emissions_data"

UNITS_AND_LINKS_SQL = f"""
    SELECT pollutant, emissions_units,
           count(*) AS facts, count(DISTINCT toid) AS links,
           min(emissions) AS lowest, max(emissions) AS highest
    FROM {VIEW_NAME}
    GROUP BY pollutant, emissions_units
"""

# Relative rank errors: one equal to the trimmed tail fraction, the other 100 times smaller.
LOOSE_ERROR, TIGHT_ERROR = 0.01, 0.0001


def build_class_facts(inventory: DataFrame) -> DataFrame:
    """Build one fact per inventory row, vehicle class and year, excluding stated totals."""
    return unpivot_measures(inventory, class_measures(inventory.columns), ID_COLUMNS)


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_class_facts(read_table(spark, data_dir, "link_inventory"))


def fact_counts(facts: DataFrame) -> dict[str, int]:
    """Return the ``loaded`` row count, plus ``present`` and ``kept`` if the facts were cleaned.

    Loading and cleaning store these counts in column metadata, so no Spark job is triggered.
    """
    return facts.schema["emissions"].metadata


def trim_and_report(facts: DataFrame, bounds: TrimBounds) -> DataFrame:
    """Trim to ``bounds``, log the before and after row counts, and store them as metadata."""
    log.info("Loaded %d facts, %d of them with a value", bounds.loaded, bounds.present)
    log.info(
        "Kept %d facts from %s to %s after cleaning", bounds.kept, bounds.lo, bounds.hi
    )
    counts = {"loaded": bounds.loaded, "present": bounds.present, "kept": bounds.kept}
    return trim(facts, bounds).withMetadata("emissions", counts)


def clean_emissions(facts: DataFrame, relative_error: float = 0.0) -> DataFrame:
    """Drop missing values and values outside the global 1st and 99th percentiles.

    The bounds are computed eagerly, once, so all downstream queries share them.
    """
    return trim_and_report(
        facts, compute_trim_bounds(facts, relative_error=relative_error)
    )


def clean_with_quartiles(
    facts: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, QuartilesProvider]:
    """Return cleaned facts and per-group quartiles, using no more scans than cleaning alone."""
    bounds, quartiles = compute_bounds_and_quartiles(facts, keys)
    return trim_and_report(facts, bounds), quartiles


def unpivot_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all inventory measures to long format, including nulls and stated totals."""
    inventory = read_table(spark, data_dir, "link_inventory")
    measures = find_measures(inventory.columns)
    loaded_count = inventory.count() * len(measures)
    log.info("Loaded %d facts", loaded_count)
    facts = unpivot_measures(inventory, measures, ID_COLUMNS)
    return facts.withMetadata("emissions", {"loaded": loaded_count})


def clean_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inventory facts, drop missing values and trim 1% from each tail."""
    return clean_emissions(read_facts(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts that were loaded, missing, trimmed from each tail and retained."""
    inventory = read_table(spark, data_dir, "link_inventory")
    facts = build_class_facts(inventory)
    value, (lo, hi) = col("emissions"), compute_trim_bounds(facts).columns()
    return facts.agg(
        lit(inventory.count()).cast("long").alias("wide_rows"),
        count("*").alias("loaded"),
        count_if(value.isNull() | value.isNaN()).alias("missing"),
        count_if(value < lo).alias("below"),
        count_if((value > hi) & ~value.isNaN()).alias("above"),
        count_if(value.between(lo, hi)).alias("cleaned"),
        lo.alias("lo"),
        hi.alias("hi"),
    )


def sql_view(
    spark: SparkSession, data_dir: str, sql: str = UNITS_AND_LINKS_SQL
) -> DataFrame:
    """Register the cleaned facts as the ``emissions_data`` temp view and run ``sql``.

    The default query shows which units each pollutant is reported in, and on how many links.
    """
    clean_facts(spark, data_dir).createOrReplaceTempView(VIEW_NAME)
    return spark.sql(sql)


def approx_quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trim bounds at a loose and a tight rank error for comparison.

    The estimates are conservative: they never trim a value that the exact bounds would keep.
    """
    quantiles = [
        Quantile(p, error)
        for p in TRIM_QUANTILES
        for error in (LOOSE_ERROR, TIGHT_ERROR)
    ]
    n, _, brackets = locate_quantiles(
        read_facts(spark, data_dir), "emissions", quantiles
    )
    bounds = {
        q: b.low if q.probability < 0.5 else b.high for q, b in zip(quantiles, brackets)
    }
    return local_table(
        spark,
        [(*quantile, n, bounds.get(quantile)) for quantile in quantiles],
        "probability double, relative_error double, n bigint, bound double",
    )

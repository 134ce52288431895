"""Distribution statistics for feed values: quantile bounds, trimming, sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from kerbside.functions.dates import month_start
from kerbside.functions.numbers import is_finite, is_positive
from kerbside.operators.boxes import approx_box_plot_stats
from kerbside.operators.cleaning import (
    TrimBounds,
    drop_missing,
    trim,
    compute_trim_bounds,
    trim_groups,
)
from kerbside.operators.clipping import compute_sigma_clip_ranges
from kerbside.operators.sampling import sample_per_group
from kerbside.operators.statistics import describe_groups
from kerbside.operators.versions import deduplicate_rows
from kerbside.plans.analysis.facts import TIGHT_ERROR
from kerbside.schema import FACT_COLUMNS
from kerbside.sources.tables import local_table, read_table
from kerbside.workspace import materialize

# Values are only comparable within the same pollutant, unit and vehicle class.
OUTLIER_GROUP_KEYS = ("pollutant", "emissions_units", "vehicle_type")

SAMPLE_SIZE = 500

# The Theta sketch is exact up to 2^14 distinct links, with a standard error of 0.8% above that.
LINK_SKETCH_BITS = 14


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emission_records")


def _exact_bounds(records: DataFrame) -> TrimBounds:
    return compute_trim_bounds(
        drop_missing(records).select("record_id", "emissions").distinct()
    )


def quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's exact 1st and 99th percentiles after deduplicating redelivered records."""
    bounds = _exact_bounds(_read_records(spark, data_dir))
    row = (bounds.present, bounds.lo, bounds.hi)
    return local_table(spark, [row], "n bigint, lo double, hi double")


def trimmed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated records with values between the feed's 1st and 99th percentiles."""
    records = _read_records(spark, data_dir).select("record_id", *FACT_COLUMNS)
    return deduplicate_rows(trim(records, _exact_bounds(records)))


def trim_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outliers per pollutant, unit and class to avoid over-trimming high-valued groups."""
    records = drop_missing(_read_records(spark, data_dir)).select(
        "record_id", *FACT_COLUMNS
    )
    return trim_groups(materialize(deduplicate_rows(records)), OUTLIER_GROUP_KEYS)


def iterative_outlier_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier bounds per pollutant, unit and class by iterative three-sigma clipping."""
    records = _read_records(spark, data_dir).filter(is_positive(col("emissions")))
    values = records.select("record_id", *OUTLIER_GROUP_KEYS, "emissions").distinct()
    return compute_sigma_clip_ranges(values, OUTLIER_GROUP_KEYS, "emissions")


def approx_trim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the feed by year and pollutant after trimming to approximate quantile bounds."""
    records = _read_records(spark, data_dir)
    bounds = compute_trim_bounds(records, relative_error=TIGHT_ERROR)
    lo, hi = bounds.columns()
    return describe_groups(trim(records, bounds), ["year", "pollutant"]).select(
        "year",
        "pollutant",
        lo.alias("lo"),
        hi.alias("hi"),
        "count",
        "sum",
        "mean",
        "std",
    )


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and approximate quartiles per pollutant, class and year in one pass."""
    records = _read_records(spark, data_dir).filter(is_finite("emissions"))
    return approx_box_plot_stats(records, ["pollutant", "vehicle_type", "year"])


def approx_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct links with positive emissions per pollutant."""
    records = _read_records(spark, data_dir).filter(
        col("toid").isNotNull() & is_positive(col("emissions"))
    )
    # Hash the ID first because the sketch ignores empty strings.
    monthly = records.groupBy(
        "pollutant", month_start("received_at").alias("month_start")
    ).agg(
        count("*").alias("row_count"),
        theta_sketch_agg(xxhash64("toid"), LINK_SKETCH_BITS).alias("sketch"),
    )
    cumulative_sketch = theta_union_agg("sketch", LINK_SKETCH_BITS).over(
        Window.partitionBy("pollutant").orderBy("month_start")
    )
    return (
        monthly.withColumn("links", theta_sketch_estimate("sketch"))
        .withColumn("links_so_far", theta_sketch_estimate(cumulative_sketch))
        .drop("sketch")
    )


def plot_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a small, deterministic, weighted sample per pollutant and year for plotting."""
    records = _read_records(spark, data_dir).filter(is_finite("emissions"))
    values = records.select("record_id", "pollutant", "year", "emissions")
    return sample_per_group(values, ["pollutant", "year"], "record_id", size)

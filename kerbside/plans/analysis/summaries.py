"""Build and save the four summaries of the cleaned facts, and compute their grand totals."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, lit

from kerbside.functions.numbers import round_half_up, sum_rounded
from kerbside.operators.ordering import number_summary_rows
from kerbside.operators.sizing import coalesce_if_small
from kerbside.operators.statistics import describe_groups, merge_group_stats
from kerbside.plans.analysis.facts import clean_facts
from kerbside.sources.sinks import write_csv_file, write_parquet
from kerbside.workspace import new_shared_path, materialize, run_concurrently

WRITERS = {"csv": write_csv_file, "parquet": write_parquet}

STACKED_COLUMNS = (
    "year",
    "pollutant",
    "vehicle_type",
    "sum",
    "mean",
    "std",
    "count",
    "emissions",
)


@dataclass(frozen=True)
class SummarySpec:
    """Grouping keys, metrics and sort order of a summary table."""

    name: str
    keys: tuple[str, ...]
    figures: tuple[str, ...]
    largest_first: bool = False

    def of(self, facts: DataFrame, scale: int | None = 2) -> DataFrame:
        """Aggregate ``facts``, round to ``scale`` decimal places and number rows in sort order."""
        return self.present(describe_groups(facts, self.keys), scale)

    def present(self, stats: DataFrame, scale: int | None = 2) -> DataFrame:
        metrics = {name: round_half_up(name, scale) for name in ("sum", "mean", "std")}
        metrics |= {"count": col("count"), "emissions": metrics["sum"]}
        summary = stats.select(
            *self.keys, *(metrics[name].alias(name) for name in self.figures)
        )
        metric_order = [desc(self.figures[0])] if self.largest_first else []
        return number_summary_rows(summary, [*metric_order, *self.keys])


TEMPORAL = SummarySpec("temporal", ("year", "pollutant"), ("sum", "mean", "std"))
VEHICLE = SummarySpec("vehicle", ("vehicle_type", "year"), ("sum", "mean", "count"))
POLLUTANT = SummarySpec("pollutant", ("pollutant", "year"), ("sum", "mean", "std"))
CONTRIBUTORS = SummarySpec(
    "top_contributors",
    ("vehicle_type", "pollutant"),
    ("emissions",),
    largest_first=True,
)
SUMMARIES = (TEMPORAL, VEHICLE, POLLUTANT, CONTRIBUTORS)


def compute_base_moments(facts: DataFrame) -> DataFrame:
    """Compute statistics, including min and max, per pollutant, class and year in one pass."""
    keys = ("pollutant", "vehicle_type", "year")
    return coalesce_if_small(materialize(describe_groups(facts, keys, extremes=True)))


def roll_up_summaries(
    moments: DataFrame, scale: int | None = 2
) -> dict[str, DataFrame]:
    """Roll up :func:`compute_base_moments` output into the four summaries, keyed by name."""
    return {
        spec.name: spec.present(merge_group_stats(moments, spec.keys), scale)
        for spec in SUMMARIES
    }


def summarize(facts: DataFrame, scale: int | None = 2) -> dict[str, DataFrame]:
    """Compute the four summaries, keyed by name, in a single pass over the facts."""
    return roll_up_summaries(compute_base_moments(facts), scale)


def union_with_label(
    tables: Mapping[str, DataFrame], label_column: str = "analysis"
) -> DataFrame:
    """Union tables, storing each table's name in ``label_column``. Missing columns become null."""
    labelled = (
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def grand_total() -> Column:
    """Return an aggregate that totals a summary's rounded sums, matching the displayed values."""
    return coalesce(sum_rounded("sum"), lit(0.0))


def save_summaries(
    spark: SparkSession, summaries: Mapping[str, DataFrame], output_dir: str
) -> dict[str, dict[str, DataFrame]]:
    """Write ``<name>_analysis.csv`` and ``.parquet``; return what is stored, by format and name."""
    targets = [(file_format, name) for file_format in WRITERS for name in summaries]

    def write_summary(file_format: str, name: str) -> DataFrame:
        summary = summaries[name].drop("position")
        return WRITERS[file_format](
            summary, f"{output_dir}/{name}_analysis.{file_format}"
        )

    written = dict(
        zip(
            targets,
            run_concurrently(spark, (partial(write_summary, *t) for t in targets)),
        )
    )
    return {fmt: {name: written[fmt, name] for name in summaries} for fmt in WRITERS}


def temporal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, mean and standard deviation of cleaned emissions by year and pollutant."""
    return TEMPORAL.of(clean_facts(spark, data_dir))


def vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, mean and count of cleaned emissions by vehicle class and year."""
    return VEHICLE.of(clean_facts(spark, data_dir))


def pollutant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, mean and standard deviation of cleaned emissions by pollutant and year."""
    return POLLUTANT.of(clean_facts(spark, data_dir))


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every vehicle class and pollutant pair by cleaned emissions across all years."""
    return CONTRIBUTORS.of(clean_facts(spark, data_dir))


def grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each summary's ``sum`` column. Totals can differ slightly because sums are rounded."""
    summaries = summarize(clean_facts(spark, data_dir))
    return union_with_label(
        {
            name: summary.agg(
                count("*").alias("group_count"), grand_total().alias("total")
            )
            for name, summary in summaries.items()
            if "sum" in summary.columns
        }
    )


def save_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the four summaries as CSV and Parquet, and return the rows read back from both."""
    summaries = summarize(clean_facts(spark, data_dir))
    written = save_summaries(
        spark, summaries, output_dir or new_shared_path(spark, "results")
    )
    combined = union_with_label(
        {fmt: union_with_label(tables) for fmt, tables in written.items()},
        "file_format",
    )
    return combined.select("file_format", "analysis", *STACKED_COLUMNS)

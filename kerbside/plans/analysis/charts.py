"""Build the data for the eight charts as tables small enough for any plotting tool."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    rint,
    struct,
    try_divide,
)

from kerbside.functions.labels import cell_label, share_label
from kerbside.functions.names import quoted
from kerbside.functions.numbers import round_half_up, sum_rounded
from kerbside.operators.boxes import (
    QuartilesProvider,
    find_iqr_outliers,
    box_plot_stats,
)
from kerbside.operators.density import kernel_density
from kerbside.operators.matrices import get_column_labels, pivot_to_matrix
from kerbside.operators.ordering import top_k, number_summary_rows
from kerbside.operators.reshape import collect_sorted_arrays, spread
from kerbside.operators.statistics import merge_group_stats
from kerbside.plans.analysis.facts import clean_facts, clean_with_quartiles, read_facts
from kerbside.plans.analysis.summaries import (
    CONTRIBUTORS,
    POLLUTANT,
    TEMPORAL,
    VEHICLE,
    compute_base_moments,
    roll_up_summaries,
)
from kerbside.schema import POLLUTANTS, YEARS
from kerbside.sources.sinks import write_parquet
from kerbside.workspace import new_shared_path, run_concurrently

CHART_FOLDER = "visualizations"
TOP_CLASS_COUNT = 5

# In fixed-schema pivots, this column collects pollutants or years with no column of their own.
OTHERS = "others"


def trend_points(temporal: DataFrame) -> DataFrame:
    return temporal.select("pollutant", "year", "sum").orderBy("pollutant", "year")


def trend_series(temporal: DataFrame) -> DataFrame:
    """Build one series per pollutant, with the legend ordered by first year, then by name."""
    series = collect_sorted_arrays(temporal, ["pollutant"], "year", "sum").toDF(
        "pollutant", "years", "sums"
    )
    numbered = number_summary_rows(
        series, [col("years")[0], "pollutant"], "legend_position"
    )
    return numbered.select("pollutant", "legend_position", "years", "sums")


def vehicle_year_matrix(vehicle: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    return spread(
        vehicle, ["vehicle_type"], "year", "sum", {y: f"sum_{y}" for y in years}, OTHERS
    )


def _with_cell_labels(matrix: DataFrame, names: Iterable[str]) -> DataFrame:
    return matrix.withColumns(
        {f"{name}_label": cell_label(col(quoted(name))) for name in names}
    )


def _full_heatmap_matrix(contributors: DataFrame) -> DataFrame:
    matrix = pivot_to_matrix(contributors, "vehicle_type", "pollutant", "emissions")
    return _with_cell_labels(matrix, get_column_labels(matrix))


def heatmap_matrix(
    contributors: DataFrame, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    columns = {name: name for name in pollutants}
    matrix = spread(
        contributors, ["vehicle_type"], "pollutant", "emissions", columns, OTHERS
    )
    return _with_cell_labels(matrix, columns)


def year_pollutant_matrix(
    summary: DataFrame, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    return spread(
        summary, ["year"], "pollutant", "mean", {p: p for p in pollutants}, OTHERS
    )


def class_totals(vehicle: DataFrame) -> DataFrame:
    """Sum the rounded yearly totals for each vehicle class."""
    return vehicle.groupBy("vehicle_type").agg(sum_rounded("sum").alias("total"))


def class_shares(vehicle: DataFrame) -> DataFrame:
    # Whole hundredths sum without floating-point error, so exact ties round half up correctly.
    hundredths = rint(col("total") * 100)
    share = try_divide(100 * hundredths, F.sum(hundredths).over(Window.partitionBy()))
    shares = class_totals(vehicle).withColumn("share_pct", round_half_up(share, 1))
    return shares.withColumn("share_label", share_label(col("share_pct")))


def top_classes(totals: DataFrame, k: int = TOP_CLASS_COUNT) -> DataFrame:
    """Return the top ``k`` vehicle classes by total, breaking ties by name."""
    return top_k(totals, [desc("total"), "vehicle_type"], k)


def top_class_series(vehicle: DataFrame, k: int = TOP_CLASS_COUNT) -> DataFrame:
    """Return yearly sums for the top ``k`` vehicle classes by total across all years."""
    series = vehicle.groupBy("vehicle_type").agg(
        sum_rounded("sum").alias("total"),
        collect_list(struct("year", "sum")).alias("points"),
    )
    top_series = top_classes(series, k)
    return top_series.select("vehicle_type", inline("points"), "total", "position")


def write_chart_tables(
    facts: DataFrame, boxes: QuartilesProvider, moments: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``visualizations/<chart_no>_<chart_name>`` for each chart and return a manifest.

    Given per-pollutant quartiles and ``compute_base_moments`` output, the facts are scanned twice.
    The three matrices have a column for every year or pollutant in the data.
    """
    summaries = roll_up_summaries(moments)
    vehicle = summaries[VEHICLE.name]
    pollutant = summaries[POLLUTANT.name]
    yearly_moments = merge_group_stats(moments, ["year"])
    builders: dict[str, Callable[[], DataFrame]] = {
        "temporal_trends": lambda: trend_points(summaries[TEMPORAL.name]),
        "vehicle_emissions": lambda: pivot_to_matrix(
            vehicle, "vehicle_type", "year", "sum", "sum_"
        ),
        "pollutant_distribution": lambda: box_plot_stats(
            facts, ["pollutant"], boxes=boxes
        ),
        "emissions_heatmap": lambda: _full_heatmap_matrix(summaries[CONTRIBUTORS.name]),
        "yearly_distribution": lambda: kernel_density(
            facts, ["year"], moments=yearly_moments
        ),
        "vehicle_contribution_pie": lambda: class_shares(vehicle),
        "vehicle_trends": lambda: top_class_series(vehicle),
        "yearly_pollutant_comparison": lambda: pivot_to_matrix(
            pollutant, "year", "pollutant", "mean"
        ),
    }

    def write_chart(chart_no: int, name: str) -> DataFrame:
        written = write_parquet(
            builders[name](), f"{output_dir}/{CHART_FOLDER}/{chart_no}_{name}"
        )
        return written.agg(
            lit(chart_no).alias("chart_no"),
            lit(name).alias("chart_name"),
            count("*").alias("row_count"),
        )

    jobs = (
        partial(write_chart, chart_no, name)
        for chart_no, name in enumerate(builders, start=1)
    )
    return reduce(DataFrame.union, run_concurrently(facts.sparkSession, jobs))


def chart_tables_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all eight chart tables from the same cleaned facts and return a manifest."""
    facts, quartiles = clean_with_quartiles(read_facts(spark, data_dir), ["pollutant"])
    output_dir = output_dir or new_shared_path(spark, "charts")
    return write_chart_tables(facts, quartiles, compute_base_moments(facts), output_dir)


def pollutant_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pollutant's series of yearly totals and legend position for the trend chart."""
    return trend_series(TEMPORAL.of(clean_facts(spark, data_dir)))


def pivot_vehicle_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot total emissions to a row per vehicle class and a column per year for the bar chart."""
    return vehicle_year_matrix(VEHICLE.of(clean_facts(spark, data_dir))).drop(OTHERS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per pollutant for the box plot."""
    facts, quartiles = clean_with_quartiles(read_facts(spark, data_dir), ["pollutant"])
    return box_plot_stats(facts, ["pollutant"], boxes=quartiles)


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts outside their pollutant's IQR fences, with link ids, for the box plot."""
    facts, quartiles = clean_with_quartiles(read_facts(spark, data_dir), ["pollutant"])
    return find_iqr_outliers(facts, ["pollutant"], boxes=quartiles)


def pivot_vehicle_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot total emissions by vehicle class and pollutant, with cell labels, for the heatmap."""
    return heatmap_matrix(CONTRIBUTORS.of(clean_facts(spark, data_dir))).drop(OTHERS)


def violin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the kernel density of each year's emissions at 100 points for the violin plot."""
    return kernel_density(clean_facts(spark, data_dir), ["year"])


def violin_inner_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and whiskers of each year's emissions for the violin plot."""
    facts, quartiles = clean_with_quartiles(read_facts(spark, data_dir), ["year"])
    return box_plot_stats(facts, ["year"], boxes=quartiles).drop("n_outliers")


def approx_violin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the kernel density per pollutant and year to within 1% using binned values."""
    facts = clean_facts(spark, data_dir)
    return kernel_density(facts, ["pollutant", "year"], bins_per_bandwidth=32)


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle class's total and percentage of all emissions for the pie chart."""
    return class_shares(VEHICLE.of(clean_facts(spark, data_dir)))


def top_k_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals of the five highest-emitting classes overall for the trend chart."""
    return top_class_series(VEHICLE.of(clean_facts(spark, data_dir)))


def pivot_year_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean emissions by year (rows) and pollutant (columns) for the comparison chart."""
    return year_pollutant_matrix(POLLUTANT.of(clean_facts(spark, data_dir))).drop(
        OTHERS
    )

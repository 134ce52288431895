"""Link rankings by emissions, concentration curves and rank correlations."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    desc,
    explode,
    inline,
    lit,
    sequence,
    stddev_pop,
    struct,
    try_divide,
)

from kerbside.functions.names import label_at
from kerbside.functions.numbers import percent, round_half_up, row_total, integer_divide
from kerbside.operators.ordering import top_k_per_group, number_rows, with_tie_range
from kerbside.operators.reshape import spread, unpivot_types, unpivot_years
from kerbside.plans.network.tonnes import LINK_KEYS, InventoryTonnes
from kerbside.schema import POLLUTANTS, Measure

TOP_LINKS = 5


def link_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank links by total tonnes per pollutant. Ties share a rank but have distinct positions."""
    inventory = InventoryTonnes.read(spark, data_dir)
    total = round_half_up(row_total([f"tonnes_{year}" for year in inventory.years]))
    links = inventory.year_columns().select(*LINK_KEYS, total.alias("tonnes")).dropna()
    numbered = number_rows(links, [desc("tonnes"), "toid"], within=["pollutant"])
    return with_tie_range(numbered, ["pollutant", "tonnes"]).select(
        "pollutant", "toid", "tonnes", col("first_tied").alias("link_rank"), "position"
    )


def top_link_series(
    spark: SparkSession, data_dir: str, k: int = TOP_LINKS
) -> DataFrame:
    """Return yearly tonnes for the ``k`` top-emitting links per pollutant and vehicle class."""
    inventory = InventoryTonnes.read(spark, data_dir)
    year_measures = [Measure(str(year), "tonnes", year) for year in inventory.years]
    series = unpivot_types(inventory.wide(), inventory.measures, LINK_KEYS).withColumn(
        "total", row_total([measure.column for measure in year_measures])
    )
    group_keys = ["pollutant", "vehicle_type"]
    top_links = top_k_per_group(
        series.filter("total > 0"), group_keys, [desc("total"), "toid"], k
    )
    yearly_tonnes = unpivot_years(
        top_links, year_measures, [*group_keys, "toid", "total", "position"]
    )
    return yearly_tonnes.dropna().select(
        *group_keys, "toid", "year", "tonnes", "total", "position"
    )


def link_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of tonnes from the top 1%, 2%, ... of links, per pollutant and year."""
    group_keys = ["pollutant", "year"]
    emitting_links = (
        InventoryTonnes.read(spark, data_dir).year_rows().filter("tonnes > 0")
    )
    numbered = number_rows(emitting_links, [desc("tonnes"), "toid"], within=group_keys)

    # Aggregate links into at most 100 bins, keyed by the first percentage that includes them.
    link_count = col("group_size")
    first_pct = integer_divide((col("position") - 1) * 100, link_count) + 1
    bins = numbered.groupBy(*group_keys, link_count, first_pct.alias("first_pct")).agg(
        F.max("position").alias("links"), F.sum("tonnes").alias("tonnes")
    )
    group_window = Window.partitionBy(*group_keys)
    bins = bins.withColumn(
        "tonnes", F.sum("tonnes").over(group_window.orderBy("first_pct"))
    )
    bins = bins.withColumn(
        "share_pct", percent(col("tonnes"), F.max("tonnes").over(group_window))
    )

    # With fewer than 100 links, one bin can cover several percentages.
    last_pct = integer_divide(col("links") * 100, link_count)
    top_pct = explode(sequence("first_pct", last_pct).cast("array<int>"))
    return bins.select(
        *group_keys, top_pct.alias("top_pct"), "links", "tonnes", "share_pct"
    )


def _to_average_rank(df: DataFrame, column: str, group_keys: list[str]) -> DataFrame:
    tie_ranges = with_tie_range(
        number_rows(df, [column, "link"], group_keys), [*group_keys, column]
    )
    ranked = tie_ranges.withColumn(column, (col("first_tied") + col("last_tied")) / 2)
    return ranked.select(*df.columns)


def pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of link tonnes per year for each pair of main pollutants."""
    pairs = list(combinations(sorted(POLLUTANTS), 2))
    yearly_tonnes = (
        InventoryTonnes.read(spark, data_dir).of_pollutants(*POLLUTANTS).year_rows()
    )
    pivoted = spread(
        yearly_tonnes,
        ["toid", "year"],
        "pollutant",
        "tonnes",
        {p: p for p in POLLUTANTS},
    )
    pair_structs = (
        struct(lit(pair_index).alias("pair"), col(a).alias("a"), col(b).alias("b"))
        for pair_index, (a, b) in enumerate(pairs)
    )
    paired = pivoted.select(
        F.hash("toid").alias("link"), "year", inline(array(*pair_structs))
    ).dropna()

    group_keys = ["year", "pair"]
    ranks = _to_average_rank(_to_average_rank(paired, "a", group_keys), "b", group_keys)
    stddev_product = stddev_pop("a") * stddev_pop("b")
    names_a, names_b = zip(*pairs)
    return (
        ranks.groupBy(*group_keys)
        .agg(
            label_at(names_a, col("pair"), "string").alias("pollutant_a"),
            label_at(names_b, col("pair"), "string").alias("pollutant_b"),
            count("*").alias("links"),
            try_divide(covar_pop("a", "b"), stddev_product).alias("rank_correlation"),
        )
        .drop("pair")
    )

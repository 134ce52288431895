"""Hotspot corridors: connected road links with the highest emission intensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from kerbside.functions.numbers import is_positive
from kerbside.operators.components import with_component
from kerbside.operators.joins import broadcast_if_small, join_broadcast_or_salted
from kerbside.operators.quantiles import Quantile, locate_quantiles
from kerbside.plans.network.tonnes import InventoryTonnes
from kerbside.sources.tables import read_table
from kerbside.workspace import materialize

HOTSPOT_QUANTILE = 0.9


def find_hotspot_links(link_tonnes: DataFrame, road_links: DataFrame) -> DataFrame:
    """Return the top 10% of links by tonnes per metre, including ties.

    Only links with a positive length in ``road_links`` are considered.
    """
    links_with_length = road_links.filter(is_positive(col("length_m")))
    node_cols = ["start_node", "end_node"]
    links = materialize(
        link_tonnes.join(
            broadcast_if_small(
                links_with_length.select("toid", "length_m", *node_cols)
            ),
            "toid",
        )
        .withColumn("intensity", col("tonnes") / col("length_m"))
        .select("toid", "tonnes", "intensity", *node_cols)
    )
    brackets = locate_quantiles(
        links, "intensity", [Quantile(HOTSPOT_QUANTILE)]
    ).brackets
    return links.filter(col("intensity") >= brackets[0].low) if brackets else links


def build_corridors(links: DataFrame) -> DataFrame:
    """Group links into corridors (connected components), each identified by its minimum ``toid``."""
    components = with_component(links, "start_node", "end_node")
    totals = (
        components.dropna(subset="component")
        .groupBy("component")
        .agg(
            F.min("toid").alias("name"),
            count("*").alias("size"),
            F.sum("tonnes").alias("sum"),
        )
    )
    return join_broadcast_or_salted(
        components, materialize(totals), ["component"], "left"
    ).select(
        "toid",
        "tonnes",
        coalesce("name", "toid").alias("corridor"),
        coalesce("size", lit(1)).alias("corridor_links"),
        coalesce("sum", "tonnes").alias("corridor_tonnes"),
    )


def hotspot_corridors(
    spark: SparkSession, data_dir: str, pollutant: str = "nox", year: int = 2019
) -> DataFrame:
    """Group the links with the most tonnes per metre for a pollutant and year into corridors."""
    link_tonnes = (
        InventoryTonnes.read(spark, data_dir)
        .of_pollutants(pollutant)
        .in_years(year)
        .year_rows()
    )
    return build_corridors(
        find_hotspot_links(link_tonnes, read_table(spark, data_dir, "road_links"))
    )

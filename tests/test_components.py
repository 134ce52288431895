import random

from kerbside.operators import components
from kerbside.operators.components import with_component
from kerbside.plans.network.corridors import build_corridors
from kerbside.sources.tables import local_table
from tests.support.compare import assert_rows


def test_chains_stars_and_rings_each_form_one_component(spark):
    nodes = random.Random(4).sample(range(-(10**12), 10**12), 500)
    chain = nodes[:200]
    star = nodes[200:400]
    ring = nodes[400:450]
    edges_by_shape = {
        "chain": list(zip(chain, chain[1:])) + [(chain[9], None), (None, chain[0])],
        "star": [(leaf, star[0]) for leaf in star] * 2,
        "ring": list(zip(ring, ring[1:] + ring[:1])),
        "loop": [(nodes[460], nodes[460]), (nodes[460], None)],
        "pair": [(nodes[470], nodes[471])],
    }
    rows = [(shape, *edge) for shape, edges in edges_by_shape.items() for edge in edges]
    edges_df = local_table(spark, rows, "shape string, start bigint, end bigint")
    labelled_edges = with_component(edges_df, "start", "end").collect()
    assert len(labelled_edges) == len(rows)
    assert len({row.component for row in labelled_edges}) == len(edges_by_shape)
    assert len({(row.shape, row.component) for row in labelled_edges}) == len(
        edges_by_shape
    )


def test_small_graph_contraction_has_no_single_task_fallback(spark, monkeypatch):
    plans = []

    def materialize_spy(df, original_materialize=components.materialize):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(components, "materialize", materialize_spy)
    edges_df = local_table(spark, [(1, 2), (2, 3), (7, 8)], "start bigint, end bigint")
    assert (
        with_component(edges_df, "start", "end").select("component").distinct().count()
        == 2
    )
    for operator in ("Coalesce", "SinglePartition", "MapInArrow"):
        assert plans and not any(operator in plan for plan in plans)


def test_corridors_connect_links_on_either_endpoint_but_not_null_nodes(spark):
    rows = [
        ("b", 1.0, 1, 2),
        ("a", 2.0, 3, 2),
        ("c", 4.0, None, 3),
        ("d", 8.0, None, None),
        ("e", 16.0, None, None),
    ]
    links_df = local_table(
        spark, rows, "toid string, tonnes double, start_node long, end_node long"
    )
    assert_rows(
        build_corridors(links_df),
        [
            ("a", 2.0, "a", 3, 7.0),
            ("b", 1.0, "a", 3, 7.0),
            ("c", 4.0, "a", 3, 7.0),
            ("d", 8.0, "d", 1, 8.0),
            ("e", 16.0, "e", 1, 16.0),
        ],
    )

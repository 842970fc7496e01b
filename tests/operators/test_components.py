import random
from itertools import pairwise

from tests.support.graphs import reference_component_roots
from tests.support.rows import make_df, collect_by_key
from tillmark.operators.components import find_connected_components
from tillmark.sources.scratch import Scratch


def collect_component_roots(spark, edges):
    with Scratch(spark, "test") as scratch:
        return collect_by_key(
            find_connected_components(
                make_df(spark, "a bigint, b bigint", edges), scratch
            ),
            "root",
        )


def test_component_root_is_min_node_in_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain_edges = pairwise(rng.sample(range(-30, 30), 60))
    star_edges = ((199, n) for n in range(100, 199))
    random_edges = (rng.choices(range(200, 260), k=2) for _ in range(50))
    edges = [*chain_edges, *star_edges, *random_edges]

    assert collect_component_roots(spark, edges) == {
        node: root
        for node, root in reference_component_roots(edges).items()
        if node != root
    }


def test_ignores_self_loops_and_edges_with_null_endpoints(spark):
    assert collect_component_roots(spark, [(1, 1), (2, None)]) == {}

from itertools import pairwise
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from sessioncast.llm.components import LINK_SCHEMA, to_star_links, connected_components
from tests.llm.corpus import reference_components
from tests.support import assert_rows, make_df


def expected_star_edges(edges):
    roots = reference_components({node for edge in edges for node in edge}, edges)
    return [(node, root) for node, root in sorted(roots.items()) if node != root]


@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_to_star_links_maps_nodes_to_component_roots(edges):
    star_edges = to_star_links(*np.array(edges, np.int64).reshape(-1, 2).T).to_pydict()
    assert list(
        zip(star_edges["node"], star_edges["root"], strict=True)
    ) == expected_star_edges(edges)


def test_long_chains_and_hubs_are_connected_across_partitions(spark, as_on_a_cluster):
    chain_nodes = Random(1).sample(range(-100, 100), 200)
    hub_edges = [(9_999, neighbour) for neighbour in range(1_000, 1_300)]
    edges = [
        *pairwise(chain_nodes),
        *hub_edges,
        (500, 501),
        (501, 500),
        (500, 501),
        (700, 700),
    ]
    assert_rows(
        connected_components(make_df(spark, LINK_SCHEMA, *edges)),
        expected_star_edges(edges),
    )


def test_empty_input_returns_no_components(spark):
    assert_rows(connected_components(make_df(spark, LINK_SCHEMA)), [])

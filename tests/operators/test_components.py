import random
from itertools import pairwise

import pytest

from clickwake.operators.components import connected_components
from tests.support import to_multiset, frame


@pytest.mark.parametrize(
    "edges_per_chunk", [1, 20], ids=["star steps alone", "with chunks"]
)
def test_handles_chains_stars_cycles_and_self_loops(spark, edges_per_chunk):
    nodes = random.Random(3).sample(range(1_000), 100)
    chain = nodes[:40]
    spokes = nodes[40:90]
    hub = nodes[90]
    cycle = nodes[91:99]
    edges = [
        *pairwise(chain),
        *((hub, spoke) for spoke in spokes),
        *pairwise(cycle + cycle),
    ]
    edges_df = frame(spark, "a int, b int", [*edges, (nodes[99], nodes[99])])
    components = chain, [hub, *spokes], cycle
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert to_multiset(connected_components(edges_df, edges_per_chunk)) == to_multiset(
        expected
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(frame(spark, "a string, b string", [])).isEmpty()

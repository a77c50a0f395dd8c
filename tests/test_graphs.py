"""Tests for hierarchy traversal and connected components against pure-Python results."""

from random import Random

import pytest

from minutebook.operators.graphs import find_roots, smallest_linked
from tests.support.compare import collect_by_key
from tests.support.files import make_df


def trace_ancestors(parents, node):
    """Return (root, depth, root's missing parent, path from root), or None on reaching a cycle."""
    chain = [node]
    while parents[chain[-1]] in parents:
        if parents[chain[-1]] in chain:
            return None
        chain.append(parents[chain[-1]])
    return chain[-1], len(chain) - 1, parents[chain[-1]], tuple(reversed(chain))


# Successive iterations cover 4, 16 and 64 nodes, so test lengths around those boundaries.
@pytest.mark.parametrize("length", [1, 3, 4, 5, 15, 16, 17, 70])
def test_find_roots_resolves_all_chains_and_excludes_cycles(spark, length):
    root_parent = None if length % 2 else -1
    parents = {0: root_parent} | {node: node - 1 for node in range(1, length)}
    parents |= {100: 100, 101: 102, 102: 103, 103: 101, 104: 103}
    nodes_df = make_df(
        spark,
        "id int, parent int, trail array<int>",
        [(n, p, [n]) for n, p in parents.items()],
    )
    actual = collect_by_key(
        find_roots(nodes_df, ["trail"]), "id", "top", "depth", "beyond", "trail"
    )
    assert actual == {
        node: trace_ancestors(parents, node)
        for node in parents
        if trace_ancestors(parents, node)
    }


def test_finds_connected_components_in_random_chains_rings_and_stars(spark):
    nodes = Random(0).sample(range(300), 300)
    chain = nodes[:150]
    ring = nodes[150:200]
    star = sorted(nodes[200:])
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *((leaf, star[-1]) for leaf in star),
    ]
    components = (chain, ring, star)
    expected = {
        node: min(group) for group in components for node in group if node != min(group)
    }
    components_df = smallest_linked(make_df(spark, "a int, b int", edges))
    assert collect_by_key(components_df, "id", "smallest") == expected

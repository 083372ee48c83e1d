"""Tests for hierarchy and connected component operators against plain Python implementations."""

import random
from collections import Counter

import pytest

from hayloft.operators.components import connected_components
from hayloft.operators.hierarchy import subtree_totals, trace_to_roots
from tests.rows import make_df, collect_sorted


def deep_chain() -> dict:
    return {0: None} | {n: n - 1 for n in range(1, 70)}


def long_loop_with_a_longer_tail() -> dict:
    cycles = {n: (n + 1) % 24 for n in range(24)} | {90: 90, 91: 92, 92: 91}
    return cycles | {n: n - 1 for n in range(24, 60)}


def random_parents() -> dict:
    rng = random.Random(4)
    return {n: rng.choice([None, *[rng.randrange(210)] * 25]) for n in range(200)}


def find_ancestors(parents: dict, node: int) -> tuple[list, object]:
    """Return the distinct nodes from `node` upwards, and the parent where traversal stopped."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node


@pytest.fixture(params=[deep_chain, long_loop_with_a_longer_tail, random_parents])
def parents(request) -> dict:
    return request.param()


@pytest.fixture
def nodes(spark, parents):
    rows = [(node, parent, f"n{node}", node * node) for node, parent in parents.items()]
    return make_df(spark, "id int, parent int, name string, amount bigint", rows)


def test_trace_to_roots(nodes, parents):
    def get_expected_row(node: int) -> tuple:
        path, end = find_ancestors(parents, node)
        if end is None:
            return (
                node,
                "rooted",
                path[-1],
                len(path) - 1,
                tuple(f"n{n}" for n in path[::-1]),
            )
        if end in parents:
            return node, "loop", None, None, None
        return node, "orphan", end, len(path), None

    assert collect_sorted(trace_to_roots(nodes, "id", "parent", "name")) == sorted(
        map(get_expected_row, parents)
    )


def test_subtree_totals(nodes, parents):
    sizes, totals = Counter(), Counter()
    for node in parents:
        for ancestor in find_ancestors(parents, node)[0]:
            sizes[ancestor] += 1
            totals[ancestor] += node * node

    expected = sorted((node, sizes[node], totals[node]) for node in parents)
    assert collect_sorted(subtree_totals(nodes, "id", "parent", "amount")) == expected


def test_connected_components(spark):
    rng = random.Random(6)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(299, n) for n in range(200, 230)],
        (500, 500),
        (501, None),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]

    component_by_node = {}
    for a, b in edges:
        if a != b and b is not None:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        make_df(spark, "a int, b int", edges), "a", "b"
    )
    assert collect_sorted(components_df, "node", "component") == sorted(
        (n, min(c)) for n, c in component_by_node.items()
    )

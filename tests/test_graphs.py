from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from dealflow.operators.cooccurrence import find_cooccurring_pairs
from dealflow.operators.graphs import find_roots, connected_components
from tests.support import assert_same_rows, create_df


def traverse_to_root(node, parents, labels):
    path = [node]
    while parents[path[-1]] in parents:
        if parents[path[-1]] in path:
            return node, None, None, None
        path.append(parents[path[-1]])
    return (
        node,
        path[-1],
        len(path) - 1,
        next(
            (labels[ancestor] for ancestor in reversed(path) if labels[ancestor]), None
        ),
    )


def test_find_roots_matches_sequential_traversal(spark):
    rng = Random(5)
    parents = {node: node + 1 for node in range(70)}
    parents |= {100: 100, 101: 100, 110: 111, 111: 112, 112: 110, 120: None, 121: 120}
    parents |= {node: node + 1 for node in range(130, 150)} | {150: 110}
    labels = {node: rng.choice([None, None, f"label-{node}"]) for node in parents}
    nodes_df = create_df(
        spark,
        "node int, parent int, label string",
        [(n, parents[n], labels[n]) for n in parents],
    )
    assert_same_rows(
        find_roots(nodes_df),
        [traverse_to_root(node, parents, labels) for node in parents],
    )


@pytest.mark.usefixtures("either_plan")
def test_connected_components_of_path_star_cycle_and_isolated_node(spark):
    expected_components = [
        range(200),
        range(200, 300),
        range(300, 305),
        range(400, 401),
    ]
    edges = [(i, i + 1) for i in range(199)] + [(200, i) for i in range(201, 300)] * 2
    edges += [(300 + i, 300 + (i + 1) % 5) for i in range(5)] + [(400, 400)]
    nodes_by_component = defaultdict(list)
    string_edges = [(str(node), str(neighbour)) for node, neighbour in edges]
    for node, component in connected_components(
        create_df(spark, "node string, neighbour string", string_edges)
    ).collect():
        nodes_by_component[component].append(int(node))
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(nodes) for nodes in expected_components
    ]


@pytest.mark.usefixtures("either_plan")
def test_cooccurring_pairs_match_brute_force(spark):
    rng = Random(7)
    rows = [
        (f"g{min(rng.randrange(40), 25)}", f"m{rng.randrange(30)}") for _ in range(250)
    ]
    members_by_group = defaultdict(set)
    for group, member in rows:
        members_by_group[group].add(member)
    pair_counts = Counter(
        pair
        for members in members_by_group.values()
        for pair in combinations(sorted(members), 2)
    )
    memberships_df = create_df(
        spark,
        "group string, member string",
        rows + [(None, "m1"), (None, "m2"), ("g1", None)] * 2,
    )
    assert_same_rows(
        find_cooccurring_pairs(memberships_df),
        [(*pair, count) for pair, count in pair_counts.items() if count >= 2],
    )


def test_large_group_does_not_cause_pair_explosion(spark):
    """Enumerating all pairs of 200,000 members would produce 20 billion rows. Each is also in a two-member group."""
    memberships_df = spark.range(200_000).selectExpr(
        "explode(array(-1, id div 2)) AS group", "id AS member"
    )
    pairs_df = find_cooccurring_pairs(memberships_df).selectExpr(
        "second - first AS distance", "shared"
    )
    assert_same_rows(pairs_df.groupBy("distance", "shared").count(), [(1, 2, 100_000)])

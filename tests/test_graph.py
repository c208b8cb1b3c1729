"""Tests comparing graph operators and near-duplicate matching with brute-force results."""

import random
from itertools import combinations, product

import pytest

from ledgerhouse.operators import graph
from ledgerhouse.operators.near_matches import link_within_one_edit
from tests.rows import assert_rows_equal, create_df, values

EDGE_SCHEMA = "source int, target int"


def compute_expected_components(edges):
    """Map each node to the minimum node ID in its component, omitting self-mappings."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {
        node: component_id
        for node, component_id in labels.items()
        if node != component_id
    }


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.fixture
def edges():
    """Return a shuffled chain with a shortcut, a star, a cycle with a tail, and a duplicate edge."""
    chain = random.Random(3).sample(range(100, 200), 11)
    star = [(0, leaf) for leaf in range(1, 30)]
    cycle = [(50, 51), (51, 52), (52, 50), (52, 53), (54, 50)]
    return [*zip(chain, chain[1:]), (chain[0], chain[3]), *star, *cycle, (0, 1)]


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= {
        100: 101,
        101: 102,
        102: 100,
        103: 100,
        104: 103,
        200: 201,
        201: 200,
        300: 5,
    }
    expected = [(node, 0, node) for node in range(1, 70)] + [(300, 0, 6)]
    expected += [(node, None, None) for node in parents if 100 <= node < 300]
    assert_rows_equal(
        graph.find_roots(create_df(spark, "node int, parent int", parents.items())),
        expected,
    )


def test_connected_components_use_minimum_node_id_as_label(spark, edges):
    rng = random.Random(4)
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(220)
    ]
    components_df = graph.connected_components(
        create_df(spark, EDGE_SCHEMA, [*edges, (77, 77), (78, None)])
    )
    assert_rows_equal(components_df, compute_expected_components(edges).items())


def test_shortest_paths_match_breadth_first_search(spark, edges):
    expected = []
    for start in {source for source, _ in edges}:
        visited, frontier, hops = {start}, {start}, 0
        while frontier := {b for a, b in edges if a in frontier} - visited:
            visited, hops = visited | frontier, hops + 1
            expected += [(start, node, hops) for node in frontier]
    assert_rows_equal(
        graph.shortest_paths(create_df(spark, EDGE_SCHEMA, edges)), expected
    )


def test_shortest_paths_through_dense_layers(spark):
    layers, width = 12, 100
    edges_df = spark.range((layers - 1) * width**2).selectExpr(
        f"id DIV {width} AS source",
        f"(id DIV {width**2} + 1) * {width} + id % {width} AS target",
    )
    layer_distance_sql = f"target DIV {width} - source DIV {width}"
    paths_df = graph.shortest_paths(edges_df).selectExpr(layer_distance_sql, "hops")
    expected = [(hops, hops, (layers - hops) * width**2) for hops in range(1, layers)]
    assert_rows_equal(paths_df.groupBy(1, 2).count(), expected)


def test_dependency_levels_use_longest_path_and_exclude_nodes_reachable_from_cycles(
    spark, edges
):
    rng = random.Random(7)
    for start in range(1000, 1200, 20):
        dag_edges = [sorted(rng.sample(range(start, start + 20), 2)) for _ in range(30)]
        edges += [
            *map(tuple, dag_edges),
            tuple(rng.sample(range(start, start + 20), 2)),
        ]
    nodes = {node for edge in edges for node in edge}
    levels = {}
    for _, node in product(nodes, nodes):
        predecessors = [source for source, target in edges if target == node]
        if all(source in levels for source in predecessors):
            levels[node] = max(
                (levels[source] + 1 for source in predecessors), default=0
            )
    assert_rows_equal(
        graph.dependency_levels(create_df(spark, EDGE_SCHEMA, edges)),
        [(node, level) for node, level in levels.items() if level],
    )


def test_dependency_levels_handle_very_long_chain(spark):
    chain = [(node - 1, node) for node in range(1, 3000)] + [
        (-1, node) for node in range(1, 3000)
    ]
    levels_df = graph.dependency_levels(create_df(spark, EDGE_SCHEMA, chain))
    assert_rows_equal(levels_df, [(node, node) for node in range(1, 3000)])


def test_one_edit_links_yield_same_components_as_pairwise_comparison(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abé𝔘", k=rng.randint(1, 6))) for _ in range(120)]
    for position in (0, 63, 64, 65, 127, 128, 129):
        long_text = "".join(rng.choices("abc", k=130))
        head = long_text[:position]
        tail = long_text[position + 1 :]
        variants = [
            head + tail,
            f"{head}X{tail}",
            f"{head}Y{long_text[position:]}",
            f"{head}ZZ{tail}",
        ]
        texts += [long_text, rng.choice(variants[:3]), variants[3]]
    rows = [(node, int(node < 40), text) for node, text in enumerate(texts)]
    expected_links = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
        and abs(len(a[2]) - len(b[2])) <= 1
        and edit_distance(a[2], b[2]) <= 1
    ]
    rows_with_nulls = [
        (900, None, "same"),
        (901, None, "same"),
        (902, 1, None),
        (903, 1, None),
    ]
    nodes_df = create_df(
        spark, "node int, country int, text string", rows + rows_with_nulls
    )
    links = values(link_within_one_edit(nodes_df, "node", "text", within=["country"]))
    assert compute_expected_components(links) == compute_expected_components(
        expected_links
    )

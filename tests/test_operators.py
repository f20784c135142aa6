"""Tests comparing the generic operators with brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict

import pytest

from tests.support import assert_same_rows, run_sql, collect_tuples
from trialhouse.operators.components import connected_components
from trialhouse.operators.joins import salted_join, adaptive_skew_join
from trialhouse.operators.median import integer_median
from trialhouse.operators.pagerank import pagerank
from trialhouse.plans.networks import collaboration_influence

PARTNERSHIPS_SQL = """
    SELECT nullif(lower(trim(lead_sponsor_agency, ' ')), ''),
           nullif(lower(trim(collaborator_agency, ' ')), ''),
           count(DISTINCT nct_number)
    FROM (
        SELECT * FROM clinical_studies_main
        QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
    ) JOIN collaborators USING (nct_number)
    GROUP BY ALL
"""


def random_edges(num_nodes, num_edges, seed):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def neighbours(edges):
    adjacency = defaultdict(Counter)
    for src, dst, *weight in edges:
        if src is not None and dst is not None and src != dst:
            adjacency[src][dst] += weight[0] if weight else 1
            adjacency[dst][src] = adjacency[src][dst]
    return adjacency


def brute_force_components(edges):
    adjacency, components = neighbours(edges), {}
    for start in sorted(adjacency):
        if start not in components:
            visited, frontier = set(), {start}
            while frontier:
                visited |= frontier
                frontier = {
                    dst for node in frontier for dst in adjacency[node]
                } - visited
            components.update({node: (node, start, len(visited)) for node in visited})
    return list(components.values())


def brute_force_pagerank(edges, iterations=20):
    adjacency = neighbours(edges)
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(iterations):
        contribs = {node: scores[node] / adjacency[node].total() for node in adjacency}
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85 * sum(contribs[n] * w for n, w in weights.items())
            for node, weights in adjacency.items()
        }
    return [(node, len(adjacency[node]), scores[node]) for node in adjacency]


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([], id="empty"),
        pytest.param(
            [(1, 1), (2, None), (None, None), (4, 3), (3, 4), (3, 4)], id="odd"
        ),
        pytest.param([(n, n + 1) for n in range(3000)], id="chain"),
        pytest.param([(n, (n + 1) % 40) for n in range(40)], id="cycle"),
        pytest.param([(500, n) for n in range(1000)], id="star"),
        pytest.param(random_edges(2000, 1100, seed=1), id="sparse"),
        pytest.param(random_edges(60, 900, seed=2), id="dense"),
    ],
)
def test_connected_components_match_breadth_first_search(spark, edges):
    components_df = connected_components(
        spark.createDataFrame(edges, "src long, dst long")
    )
    assert_same_rows(collect_tuples(components_df), brute_force_components(edges))


@pytest.mark.parametrize("iterations, links_per_slice", [(0, 1000), (1, 1000), (7, 4)])
def test_pagerank_matches_reference_regardless_of_slice_size(
    spark, iterations, links_per_slice
):
    pairs = [
        *random_edges(50, 80, seed=3),
        *[(0, n) for n in range(60)],
        (1, None),
        (90, 91),
    ]
    edges = [(src, dst, 1 + i % 3) for i, (src, dst) in enumerate(pairs)]
    edges_df = spark.createDataFrame(edges, "src long, dst long, weight long")
    scores_df = pagerank(edges_df, iterations, links_per_slice=links_per_slice)
    assert_same_rows(collect_tuples(scores_df), brute_force_pagerank(edges, iterations))


def test_collaboration_influence_matches_pagerank_of_partnerships(spark, folder):
    expected = brute_force_pagerank(run_sql(folder, PARTNERSHIPS_SQL).fetchall())
    assert_same_rows(collect_tuples(collaboration_influence(spark, folder)), expected)


def test_medians_are_exact_across_buckets(spark):
    rng = random.Random(4)
    choices = [
        -(2**40),
        -65_537,
        -1,
        0,
        1,
        65_535,
        65_536,
        131_072,
        99_999_999,
        2**50,
        None,
    ]
    groups = {
        key: rng.choices(choices, k=rng.randint(1, 9)) for key in [None, *range(200)]
    }
    rows = [
        (key, *entry)
        for key, values in groups.items()
        for entry in Counter(values).items()
    ]
    histogram_df = spark.createDataFrame(rows, "key int, size long, studies long")
    non_null = {
        key: [v for v in values if v is not None] for key, values in groups.items()
    }
    expected = [
        (key, float(statistics.median(sizes)))
        for key, sizes in non_null.items()
        if sizes
    ]
    assert_same_rows(
        collect_tuples(integer_median(histogram_df, ["key"], "size", "studies")),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_adaptive_skew_join_matches_standard_join(spark, how):
    rows = [("a", 1), ("a", 1), ("b", 2), (None, 3), ("", 4)]
    left_df = spark.createDataFrame(rows, "k string, l int")
    right_df = spark.createDataFrame(
        [("a", 5), ("a", None), (None, 6), ("c", 7)], "k string, r int"
    )
    joined_df = adaptive_skew_join(left_df, right_df, ["k"], how)
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(left_df.join(right_df, "k", how))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("rows_per_slice", [2, 10, 1000])
def test_salted_join_matches_standard_join(spark, how, rows_per_slice):
    def make_df(value_col, key_counts):
        rows = [(key, i % 2) for key, count in key_counts.items() for i in range(count)]
        random.Random(6).shuffle(rows)
        return spark.createDataFrame(rows, f"k string, {value_col} int")

    left_df = make_df(
        "l",
        {"both": 30, "left": 40, "right": 1, "only left": 25, None: 25, "": 1, "x": 1},
    )
    right_df = make_df(
        "r", {"both": 30, "left": 2, "right": 40, "only right": 25, None: 25, "": 1}
    )
    joined_df = salted_join(left_df, right_df, "k", how, rows_per_slice)
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(left_df.join(right_df, "k", how))
    )

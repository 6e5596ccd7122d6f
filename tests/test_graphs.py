"""Validate graph algorithms against union-find, an exact PageRank solution and the definition of modularity."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support import (
    assert_rows,
    create_df,
    run_reference_sql,
    rows_of,
    union_find_components,
)
from trophylake.analytics.co_ownership import game_communities
from trophylake.analytics.networks import game_flow_rank
from trophylake.operators import graphs
from trophylake.operators.graphs import (
    detect_communities,
    connected_components,
    page_rank,
)

EDGE_SCHEMA = "scope string, source long, target long, weight long"


def exact_page_rank(nodes, weights):
    transitions = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        dtype=float,
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def test_connected_components_with_long_chain_star_and_self_loops(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(900, 950)),
        (2000, 2000),
        (7, 7),
        (901, 1000),
    ]
    rows = [("a", *edge, 1) for edge in edges] + [("b", 5, 1000, 1)]
    expected = [
        ("a", node, root)
        for node, root in union_find_components(edges).items()
        if node != root
    ]
    assert_rows(
        connected_components(create_df(spark, EDGE_SCHEMA, rows)),
        [*expected, ("b", 1000, 5)],
    )


def test_page_rank_with_cycle_dangling_nodes_and_isolated_node(spark):
    weights = {(1, 2): 3, (2, 1): 1, (2, 3): 1, (1, 3): 1, (4, 1): 2, (4, 5): 1}
    nodes = create_df(
        spark,
        "scope string, node long",
        [*(("a", node) for node in range(6)), ("b", 1)],
    )
    edges = create_df(
        spark, EDGE_SCHEMA, [("a", *edge, weight) for edge, weight in weights.items()]
    )
    expected = {
        ("a", node): score for node, score in exact_page_rank(range(6), weights).items()
    }
    scores = {
        (scope, node): score for scope, node, score in rows_of(page_rank(nodes, edges))
    }
    assert scores == pytest.approx({**expected, ("b", 1): 1.0}, rel=1e-7)


def test_game_flow_rank_matches_exact_page_rank(spark, landing_dir):
    result = game_flow_rank(spark, landing_dir).toPandas()
    starts = run_reference_sql(landing_dir, "game_starts").sort_values(
        ["started_on", "gameid"]
    )
    assert set(result.console) == set(starts.console)
    for console, rows in starts.groupby("console"):
        weights = Counter(
            edge
            for _, games in rows.groupby("playerid").gameid
            for edge in pairwise(games)
        )
        ranked = result[result.console == console].set_index(
            "gameid", verify_integrity=True
        )
        assert ranked.score.to_dict() == pytest.approx(
            exact_page_rank(list(set(rows.gameid)), weights), rel=1e-7
        )
        for endpoint, column in enumerate(["out_weight", "in_weight"]):
            assert Counter(ranked[column].to_dict()) == Counter(
                edge[endpoint] for edge in weights.elements()
            )


def test_two_bridged_cliques_form_two_communities(spark):
    cliques = [
        ("a", *edge, 5)
        for first in (0, 10)
        for edge in combinations(range(first, first + 5), 2)
    ]
    communities = detect_communities(
        create_df(spark, EDGE_SCHEMA, [*cliques, ("a", 4, 10, 1)])
    )
    assert_rows(
        communities.select("node", "community", "modularity"),
        [
            (first + offset, first, 100 / 101 - 0.5)
            for first in (0, 10)
            for offset in range(5)
        ],
    )


def test_negative_modularity_falls_back_to_connected_components(spark):
    triangle = create_df(
        spark, EDGE_SCHEMA, [("a", 1, 2, 1), ("a", 2, 3, 1), ("a", 1, 3, 1)]
    )
    communities = detect_communities(triangle, tolerance=10)
    assert_rows(
        communities.select("node", "community", "modularity"),
        [(node, 1, 0.0) for node in (1, 2, 3)],
    )


def test_game_communities_are_connected_and_report_correct_modularity(
    spark, medium_landing
):
    result = game_communities(spark, medium_landing).toPandas()
    edges = run_reference_sql(medium_landing, "games_owned_together").query("lift >= 2")
    assert set(result.console) == set(edges.console)
    for console, pairs in edges.groupby("console"):
        games = result[result.console == console].set_index(
            "gameid", verify_integrity=True
        )
        strengths = (
            pairs.melt("n_both", ["gameid_a", "gameid_b"]).groupby("value").n_both.sum()
        )
        assert games.strength.to_dict() == strengths.to_dict()

        internal_edges = pairs[
            pairs.gameid_a.map(games.community_id)
            == pairs.gameid_b.map(games.community_id)
        ]
        roots = union_find_components(
            zip(internal_edges.gameid_a, internal_edges.gameid_b, strict=True)
        )
        assert games.community_id.to_dict() == {
            game: roots.get(game, game) for game in games.index
        }
        assert (
            games.community_games
            == games.groupby("community_id").strength.transform("size")
        ).all()

        shares = games.groupby("community_id").strength.sum() / games.strength.sum()
        modularity = (
            internal_edges.n_both.sum() / pairs.n_both.sum() - (shares**2).sum()
        )
        assert list(games.modularity.unique()) == [pytest.approx(modularity)]
        assert modularity >= 0.4


@pytest.mark.parametrize("job", [game_flow_rank, game_communities])
def test_empty_input_returns_no_rows(spark, empty_landing, job):
    assert rows_of(job(spark, empty_landing)) == []


def test_high_degree_node_is_split_across_short_adjacency_lists(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_LIST_ARCS", 50)
    edges = create_df(spark, EDGE_SCHEMA, [("a", 0, leaf, 1) for leaf in range(1, 501)])
    nodes = spark.range(501).selectExpr(
        "'a' AS scope",
        "id AS node",
        "if(id = 0, 500, 1) AS degree",
        "degree AS strength",
        "1000D AS total",
    )
    adjacency_lists = [
        row.arcs
        for row in graphs._build_adjacency_lists(edges, nodes)
        .where("neighbour = 0")
        .collect()
    ]
    assert len(adjacency_lists) == 10
    assert max(map(len, adjacency_lists)) < 100
    assert sorted(arc.node for arcs in adjacency_lists for arc in arcs) == list(
        range(501)
    )

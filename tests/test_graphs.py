import random

import numpy as np
import pytest

from readerpulse.operators import graphs
from readerpulse.operators.graphs import (
    connected_components,
    shortest_path_lengths,
    page_rank,
)
from readerpulse.plans.audience import identity_stitching
from readerpulse.plans.navigation import page_importance
from tests.support.compare import fetch_definition_rows, collect_sorted_rows
from tests.support.tables import make_df

EDGE_SCHEMA = "source string, target string, weight long"


def compute_reference_pagerank(edges: list[tuple]) -> dict[str, float]:
    """Compute PageRank directly from the dense transition matrix."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: position for position, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight, *_ in edges:
        adjacency[node_index[source], node_index[target]] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * adjacency / adjacency.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.identity(len(nodes)) - damped_transitions.T, teleport),
        )
    )


@pytest.fixture
def pass_plans(monkeypatch, capsys) -> list[str]:
    """Capture the executed plan of each iteration that scans a graph's cached edges."""
    plans = []
    original_materialize = graphs.materialize

    def materialize_and_capture_plan(df):
        materialized_df = original_materialize(df)
        df.explain()
        plan = capsys.readouterr().out
        if "InMemoryTableScan" in plan:
            plans.append(plan)
        return materialized_df

    monkeypatch.setattr(graphs, "materialize", materialize_and_capture_plan)
    return plans


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir"])
def test_page_importance_matches_reference_pagerank(spark, request, source):
    data_dir = request.getfixturevalue(source)
    expected = compute_reference_pagerank(
        fetch_definition_rows(data_dir, "page_transitions")
    )
    assert dict(page_importance(spark, data_dir).collect()) == pytest.approx(
        expected, rel=1e-7
    )


def test_pagerank_handles_sharded_hub_dangling_nodes_and_closed_cycle(spark):
    edges = [("hub", f"leaf{n}", n + 1) for n in range(20)]
    edges += [("lone", "hub", 1), ("leaf0", "x", 1), ("x", "y", 1), ("y", "x", 1)]
    ranks_df = page_rank(make_df(spark, edges, EDGE_SCHEMA), shard_size=3)
    assert dict(ranks_df.collect()) == pytest.approx(
        compute_reference_pagerank(edges), rel=1e-7
    )


@pytest.mark.parametrize("shard_size", [2, 1000])
def test_shortest_paths_handle_long_chains_and_shortcuts(spark, shard_size):
    edges = [(str(n), str(n + 1), 1) for n in range(20)] + [
        ("0", str(n), 1) for n in range(2, 5)
    ]
    edges += [("20", "0", 1), ("unreached", "0", 1)]
    origins_df = make_df(spark, [("0",), ("0",), ("apart",)], "node string")
    distances_df = shortest_path_lengths(
        make_df(spark, edges, EDGE_SCHEMA), origins_df, shard_size
    )
    expected = {str(n): max(n - 3, 1) for n in range(1, 21)} | {"0": 0, "apart": 0}
    assert collect_sorted_rows(distances_df) == sorted(expected.items())


def test_ranks_are_never_broadcast(spark, pass_plans):
    edges = [
        ("a", "b", 2),
        ("a", "c", 1),
        ("b", "c", 1),
        ("c", "a", 1),
        ("c", "end", 3),
    ]
    ranks_df = page_rank(make_df(spark, edges, EDGE_SCHEMA))
    assert dict(ranks_df.collect()) == pytest.approx(
        compute_reference_pagerank(edges), rel=1e-7
    )
    assert {plan.count("BroadcastExchange") for plan in pass_plans} == {0}


def test_distances_are_never_broadcast(spark, pass_plans):
    edges = [(str(n), str(n + 1), 1) for n in range(8)]
    distances_df = shortest_path_lengths(
        make_df(spark, edges, EDGE_SCHEMA), make_df(spark, [("0",)], "node string")
    )
    assert collect_sorted_rows(distances_df) == [(str(n), n) for n in range(9)]
    # The first iteration also joins the origin nodes, which Spark may broadcast if small enough.
    assert {plan.count("BroadcastExchange") for plan in pass_plans[1:]} == {0}


def test_connected_components_of_shuffled_chains_and_a_star(spark):
    nodes = [f"n{n:04}" for n in range(900)]
    random.Random(3).shuffle(nodes)
    groups = [nodes[:400], sorted(nodes[400:600]), nodes[600:]]
    edges = [(a, b, 1) for chain in groups[:2] for a, b in zip(chain, chain[1:])]
    edges += [(max(groups[2]), node, 1) for node in groups[2]] + [("loop", "loop", 1)]
    components_df = connected_components(make_df(spark, edges, EDGE_SCHEMA))
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(group)) for group in groups for node in group
    )


@pytest.mark.parametrize("one_pageview_id", [False, True])
def test_identity_stitching_ignores_agents_with_over_fifty_users(
    spark, tables, one_pageview_id
):
    views, events = [], []
    for agent, user_count in [("home", 50), ("library", 51)]:
        for user in range(user_count):
            pageview_id = agent if one_pageview_id else f"{agent}{user}"
            views.append({"pageview_id": pageview_id, "user_id": f"{agent}{user}"})
            events.append({"pageview_id": pageview_id, "agent_id": agent})
    groups_df = identity_stitching(spark, tables(pageviews=views, page_events=events))
    expected = [("home0", 50)] * 50 + [(f"library{user}", 1) for user in range(51)]
    assert collect_sorted_rows(groups_df, "group_id", "group_users") == sorted(expected)

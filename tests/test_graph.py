"""Test the graph algorithms against plain Python on topologies that are rare in referral data."""

import random
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from footfall.graph.algorithms import (
    find_component_roots,
    find_nearest_origins,
    page_rank,
)
from footfall.graph.referrals import compute_donation_probabilities
from footfall.graph.routing import links_at
from footfall.schemas import DONATION, LONG, THIRD_PARTY_CLICK, build_schema
from footfall.scratch import IterationState
from footfall.session import settings
from tests.building import count_rows, event, make_df
from tests.planning import get_downstream_operators


def create_nodes_df(spark, node_ids):
    return make_df(
        spark, [{"id": node_id} for node_id in node_ids], build_schema(id=LONG)
    )


def create_edges_df(spark, edges):
    rows = [{"source": source, "target": target} for source, target in edges]
    return make_df(spark, rows, build_schema(source=LONG, target=LONG))


def test_page_rank_matches_power_iteration_with_hub_and_dangling_nodes(spark):
    num_nodes = 12
    edges = [(0, n) for n in range(1, 9)] + [(1, 0), (2, 0), (3, 4), (4, 3)]
    adjacency = np.zeros((num_nodes, num_nodes))
    adjacency[tuple(zip(*edges))] = 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        expected = 0.15 / num_nodes + 0.85 * expected @ transition_matrix

    ranks_df = page_rank(
        create_nodes_df(spark, range(num_nodes)), create_edges_df(spark, edges), 7, 0.85
    )
    assert [
        score for _, score in sorted(count_rows(ranks_df, "id", "score"))
    ] == pytest.approx(expected)


def test_bfs_follows_edge_direction_handles_cycles_and_breaks_ties(spark):
    edges = [
        (1, 10),
        (2, 10),
        (2, 11),
        (10, 12),
        (11, 12),
        (12, 10),
        (12, 1),
        (13, 1),
        (11, 14),
    ]
    reached_df = find_nearest_origins(
        create_nodes_df(spark, [1, 2]), create_edges_df(spark, edges)
    )
    assert sorted(count_rows(reached_df, "id", "depth", "origin").elements()) == [
        (1, 0, 1),
        (2, 0, 2),
        (10, 1, 1),
        (11, 1, 2),
        (12, 2, 1),
        (14, 2, 2),
    ]


def test_bfs_has_no_depth_limit_and_batches_levels_per_checkpoint(spark):
    chain_df = create_edges_df(spark, [(n, n + 1) for n in range(40)])
    with patch.object(
        IterationState, "advance", autospec=True, side_effect=IterationState.advance
    ) as advance_spy:
        reached_df = find_nearest_origins(create_nodes_df(spark, [0]), chain_df)
    assert advance_spy.call_count == 9
    assert count_rows(reached_df, "id", "depth") == {(n, n): 1 for n in range(41)}


def test_connected_components_of_long_chains_and_stars(spark):
    node_ids = random.Random(4).sample(range(10_000), 1_500)
    components = [node_ids[:1_000], sorted(node_ids[1_000:1_400]), node_ids[1_400:]]
    edges = [edge for chain in components[:2] for edge in zip(chain, chain[1:])]
    edges += [(leaf, max(components[2])) for leaf in components[2]] * 2

    expected = {
        (node, min(component)): 1
        for component in components
        for node in component
        if node != min(component)
    }
    assert count_rows(find_component_roots(create_edges_df(spark, edges))) == expected


def test_donation_probability_uses_exact_step_limit(spark):
    def make_transition(event_type, source, target):
        return event(
            event_type, host="a.test", path=target, referer=f"https://a.test{source}"
        )

    events = [
        make_transition("other", "/loop", "/loop"),
        make_transition(DONATION, "/loop", None),
    ]
    events += [
        make_transition(None, "/start", "/loop"),
        make_transition(THIRD_PARTY_CLICK, "/start", "/start"),
    ]
    assert count_rows(
        compute_donation_probabilities(make_df(spark, events * 2), moves=7)
    ) == {
        ("a.test/loop", 2, 1 - 2**-7): 1,
        ("a.test/start", 2, (1 - 2**-6) / 2): 1,
    }


def test_iteration_state_retains_only_latest_checkpoint(spark):
    iteration_state = IterationState(spark)
    state_df = spark.range(1)
    for _ in range(3):
        state_df, _ = iteration_state.advance(state_df.selectExpr("id + 1 AS id"))
    assert count_rows(state_df) == {3: 1}
    latest_dir = Path(urlparse(state_df.inputFiles()[0]).path).parent
    assert list(latest_dir.parent.iterdir()) == [latest_dir]


def test_hub_edges_are_spread_across_partitions_and_shuffled_only_once(spark):
    edges = [(0, target) for target in range(1, 901)] + [(1, 2), (2, 0), (3, 0)]
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": -1}
    with links_at(
        create_edges_df(spark, edges), "source", links_per_part=10
    ) as join_outgoing_edges:
        with settings(spark, no_broadcast_conf | {"spark.sql.adaptive.enabled": False}):
            joined_df = join_outgoing_edges(create_nodes_df(spark, [0, 1, 2, 4]))
            assert count_rows(joined_df, "source", "target") == dict.fromkeys(
                edges[:-1], 1
            )
            assert (
                max(count_rows(joined_df.select(spark_partition_id())).values()) < 250
            )
            downstream_operators = get_downstream_operators(
                joined_df, "InMemoryTableScan"
            )
            assert "SortMergeJoin" in downstream_operators
            assert not {"Exchange", "Sort"} & set(downstream_operators)

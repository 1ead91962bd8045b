"""Iterative graph algorithms implemented as joins and aggregations over numeric node ids.

Nodes have an `id`; edges have a `source` and a `target`. Adjacency lists are never collected: a
high-degree node's incoming values are aggregated before the shuffle, and its outgoing edges are
spread across tasks. State is checkpointed to shared scratch storage, so losing an executor only
requires recomputing part of one step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    some,
    struct,
    try_divide,
    when,
)

from footfall.functions.logic import total
from footfall.graph.routing import links_at
from footfall.operators.joins import join_totals, union_by_name
from footfall.scratch import IterationState, materialize

_MOVES_PER_STATE = 5


def assign_node_ids(nodes: DataFrame, name_col: str) -> DataFrame:
    """Assign each uniquely named node an `id` that follows the sort order of `name_col`."""
    return materialize(
        nodes.orderBy(name_col).withColumn("id", monotonically_increasing_id())
    )


def _compute_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    endpoints = array(
        struct(col("target").alias("id"), lit(True).alias("incoming")),
        struct(col("source").alias("id"), lit(False).alias("incoming")),
    )
    is_incoming = col("incoming")
    return (
        union_by_name([nodes.select("id"), edges.select(inline(endpoints))])
        .groupBy("id")
        .agg(
            count_if(is_incoming).alias("in_links"),
            count_if(~is_incoming).alias("out_links"),
        )
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run fixed-iteration PageRank and return each node's `in_links`, `out_links` and `score`.

    Dangling nodes (no outgoing edges) distribute their score over all nodes, so scores sum to 1.
    """
    is_dangling = col("out_links") == 0
    state = IterationState(nodes.sparkSession)
    degrees, counts = state.advance(
        _compute_degrees(nodes, edges),
        nodes=F.count("*"),
        dead_ends=count_if(is_dangling),
    )
    uniform_weight = 1 / max(counts["nodes"], 1)
    ranks = degrees.withColumn("score", lit(uniform_weight))
    dangling_mass = counts["dead_ends"] * uniform_weight

    score_per_edge = try_divide("score", "out_links").alias("received")
    degree_aggs = [F.max(name).alias(name) for name in ("in_links", "out_links")]
    damped_sum = damping * total("received")
    dangling_mass_agg = total(when(is_dangling, col("score")))
    with links_at(edges, "source") as join_out_edges:
        for _ in range(iterations):
            contributions = join_out_edges(
                ranks.select("id", score_per_edge)
            ).selectExpr("target AS id", "received")
            score = (
                damped_sum + (1 - damping + damping * dangling_mass) * uniform_weight
            )
            new_ranks = (
                union_by_name([ranks, contributions])
                .groupBy("id")
                .agg(*degree_aggs, score.alias("score"))
            )
            ranks, metrics = state.advance(new_ranks, stranded=dangling_mass_agg)
            dangling_mass = metrics["stranded"]
    return ranks


def find_nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Find each reachable node's `depth` and nearest `origin` by multi-source breadth-first search.

    Ties are broken by the lowest origin id. Each iteration expands the frontier by several hops in
    one query plan, then merges the results into the visited set.
    """
    state = IterationState(origins.sparkSession)
    visited = origins.select("id", col("id").alias("origin"), lit(0).alias("depth"))
    nearest = F.min(struct("depth", "origin")).alias("nearest")
    with links_at(edges, "source") as join_out_edges:
        for start_depth in count(0, _MOVES_PER_STATE):
            frontier, levels = visited.where(col("depth") == start_depth), [visited]
            for depth in range(start_depth + 1, start_depth + _MOVES_PER_STATE + 1):
                by_target = join_out_edges(frontier.drop("depth")).groupBy(
                    col("target").alias("id")
                )
                frontier = by_target.agg(
                    F.min("origin").alias("origin"), lit(depth).alias("depth")
                )
                levels.append(frontier)
            merged = union_by_name(levels).groupBy("id").agg(nearest)
            visited, metrics = state.advance(
                merged.select("id", "nearest.origin", "nearest.depth"),
                deepest=F.max("depth"),
            )
            if metrics["deepest"] != depth:
                return visited


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each linked node to its connected component's `root` (lowest id); roots have no row.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither adds edges, and long chains shrink geometrically.
    """
    high = col("high")
    low = col("low")
    min_neighbour = col("least")
    changed = col("moved")

    def with_min_neighbour(edges: DataFrame, join_key: str, how: str) -> DataFrame:
        min_neighbours = (
            edges.groupBy(high.alias("node")).agg(F.min(low)).toDF(join_key, "least")
        )
        return join_totals(edges, min_neighbours, [join_key], how)

    def large_star(edges: DataFrame) -> DataFrame:
        return (
            with_min_neighbour(edges, "low", "left")
            .groupBy(high, coalesce(min_neighbour, low).alias("low"))
            .agg(some(min_neighbour.isNotNull()).alias("moved"))
        )

    def small_star(edges: DataFrame) -> DataFrame:
        return (
            with_min_neighbour(edges, "high", "inner")
            .groupBy(
                when(low == min_neighbour, high).otherwise(low).alias("high"),
                min_neighbour.alias("low"),
            )
            .agg(some(changed | (low != min_neighbour)).alias("moved"))
        )

    edges = input_edges.where(col("source") != col("target")).select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    state = IterationState(input_edges.sparkSession)
    while True:
        edges, metrics = state.advance(
            small_star(large_star(edges)), moved=count_if(changed)
        )
        if not metrics["moved"]:
            return edges.select(high.alias("id"), low.alias("root"))


def compute_expected_rewards(
    rewards: DataFrame, transitions: DataFrame, num_steps: int
) -> DataFrame:
    """Compute each node's `value`: the expected total reward of a `num_steps` random walk from it.

    `rewards` holds each node's single-step `value`, and `transitions` holds each edge's transition
    probability in `chance`. Nodes with zero expected reward may be omitted.
    """
    state = IterationState(rewards.sparkSession)
    values = rewards
    weighted_value = (col("chance") * col("value")).alias("value")
    with links_at(transitions, "target") as join_in_edges:
        for step in range(2, num_steps + 1):
            future_rewards = join_in_edges(values).select(
                col("source").alias("id"), weighted_value
            )
            values = (
                rewards.unionByName(future_rewards)
                .groupBy("id")
                .agg(F.sum("value").alias("value"))
            )
            if (num_steps - step) % _MOVES_PER_STATE == 0:
                values, _ = state.advance(values)
    return values

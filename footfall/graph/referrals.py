"""Referral graph metrics for pages and hosts.

A page is identified by a request's host and path. An event whose referer is one of the network's
own pages creates an edge from that page to the event's page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, some, when

from footfall.functions.logic import total
from footfall.functions.text import ascii_lower
from footfall.functions.urls import page_url, referring_page, url_host
from footfall.graph.algorithms import (
    find_component_roots,
    compute_expected_rewards,
    find_nearest_origins,
    assign_node_ids,
    page_rank,
)
from footfall.operators.columns import with_computed_once
from footfall.operators.joins import join_totals
from footfall.schemas import DONATION, EVENT_COLUMNS, THIRD_PARTY_CLICK
from footfall.scratch import materialize
from footfall.sources.snapshot import read_table


def _event_page_url() -> Column:
    return page_url(col("host"), col("path"))


def _build_page_nodes(events: DataFrame) -> DataFrame:
    pages = (
        events.groupBy(_event_page_url().alias("page_url"))
        .agg(some(col("path") == "/").alias("is_home"))
        .where(col("page_url").isNotNull())
    )
    return assign_node_ids(pages, "page_url")


def _resolve_node_ids(
    named_edges: DataFrame, nodes: DataFrame, name_col: str, targets: str = "inner"
) -> DataFrame:
    """Replace each edge's `source_name` and `target_name` with the matching node ids."""
    node_ids = nodes.select(name_col, "id")
    return (
        named_edges.join(node_ids.toDF("source_name", "source"), "source_name")
        .join(node_ids.toDF("target_name", "target"), "target_name", targets)
        .drop("source_name", "target_name")
    )


def _build_links(
    events: DataFrame, source: Column, target: Column, nodes: DataFrame, name_col: str
) -> DataFrame:
    referred_events = with_computed_once(
        events.where(col("referer") != ""), "source_name", source
    )
    named_edges = referred_events.select(
        "source_name", target.alias("target_name")
    ).distinct()
    return materialize(
        _resolve_node_ids(named_edges, nodes, name_col).where(
            col("source") != col("target")
        )
    )


def _build_page_links(events: DataFrame, pages: DataFrame) -> DataFrame:
    return _build_links(
        events, referring_page(col("referer")), _event_page_url(), pages, "page_url"
    )


def rank_pages(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each page's in-degree, out-degree and PageRank `score`."""
    pages = _build_page_nodes(events)
    ranks = page_rank(pages, _build_page_links(events, pages), iterations, damping)
    return pages.join(ranks, "id").select("page_url", "in_links", "out_links", "score")


def compute_click_depths(events: DataFrame) -> DataFrame:
    """Find each page's minimum click depth and nearest home page; both are null if unreachable."""
    pages = _build_page_nodes(events)
    home_pages = pages.where("is_home")
    reachable = find_nearest_origins(home_pages, _build_page_links(events, pages))
    depths = reachable.join(
        home_pages.select("id", "page_url").toDF("origin", "nearest_home"), "origin"
    )
    return pages.join(depths, "id", "left").select("page_url", "depth", "nearest_home")


def find_host_components(events: DataFrame) -> DataFrame:
    """Return each host with its connected component's size and lexicographically first host."""
    event_host = ascii_lower(col("host"))
    host_names = (
        events.where(col("host") != "").select(event_host.alias("host")).distinct()
    )
    hosts = assign_node_ids(host_names, "host")
    roots = find_component_roots(
        _build_links(events, url_host(col("referer")), event_host, hosts, "host")
    )
    non_root_counts = roots.groupBy("root").agg(count("*").alias("others"))
    components = (
        hosts.toDF("group_host", "root")
        .join(non_root_counts, "root", "left")
        .fillna(0, ["others"])
    )
    members = hosts.join(roots, "id", "left").select(
        "host", coalesce("root", "id").alias("root")
    )
    component_size = (col("others") + 1).alias("group_size")
    return join_totals(members, components, ["root"]).select(
        "host", "group_host", component_size
    )


def compute_donation_probabilities(events: DataFrame, moves: int = 10) -> DataFrame:
    """Compute each page's transition count and the probability of a donation within `moves` steps.

    Each event referred by a page is a transition out of it. A donation ends the random walk in
    success; a third-party click or an event without a page ends it in failure.
    """
    pages = _build_page_nodes(events)
    is_donation = col("event").eqNullSafe(DONATION)
    is_non_terminal = ~is_donation & ~col("event").eqNullSafe(THIRD_PARTY_CLICK)
    referred_events = (
        events.where(col("referer") != "").select(*EVENT_COLUMNS).distinct()
    )
    named_edges = (
        with_computed_once(
            referred_events, "source_name", referring_page(col("referer"))
        )
        .groupBy(
            "source_name", when(is_non_terminal, _event_page_url()).alias("target_name")
        )
        .agg(count("*").alias("moves"), count_if(is_donation).alias("donations"))
    )
    transition_counts = materialize(
        _resolve_node_ids(named_edges, pages, "page_url", targets="left")
    )
    outgoing_stats = materialize(
        transition_counts.groupBy(col("source").alias("id")).agg(
            F.sum("moves").alias("move_count"),
            (total("donations") / F.sum("moves")).alias("value"),
        )
    )
    transitions = materialize(
        transition_counts.where(col("target").isNotNull())
        .join(outgoing_stats.withColumnRenamed("id", "source"), "source")
        .select("source", "target", (col("moves") / col("move_count")).alias("chance"))
    )
    rewards = outgoing_stats.where(col("value") > 0).select("id", "value")
    return (
        pages.join(outgoing_stats.select("id", "move_count"), "id", "left")
        .join(compute_expected_rewards(rewards, transitions, moves), "id", "left")
        .select("page_url", "move_count", col("value").alias("donation_chance"))
        .fillna(0)
    )


def page_referral_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute PageRank over a snapshot's page referral graph."""
    return rank_pages(read_table(spark, tables_dir, "ui_events"))


def page_click_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the click depth from the nearest home page for each page in a snapshot."""
    return compute_click_depths(read_table(spark, tables_dir, "ui_events"))


def host_referral_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group a snapshot's hosts into connected components of the referral graph."""
    return find_host_components(read_table(spark, tables_dir, "ui_events"))


def page_donation_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the probability of a donation within ten steps from each page in a snapshot."""
    return compute_donation_probabilities(read_table(spark, tables_dir, "ui_events"))

"""Pre-partitioned, cached edges for the repeated joins in iterative graph algorithms."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from footfall.scratch import materialize_with_count
from footfall.session import cached

LINKS_PER_PARTITION = 100_000


@contextmanager
def links_at(
    edges: DataFrame, join_key: str, links_per_part: int = LINKS_PER_PARTITION
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins nodes to edges, matching the node `id` to the edge's `join_key`.

    Edges are shuffled and sorted once, so each join shuffles only the nodes. To avoid skew, the
    edges of a high-degree node are salted across partitions, and its row is replicated per salt.
    """
    num_salts = ceil(count("*") / links_per_part).alias("parts")
    hot_keys, hot_key_count = materialize_with_count(
        edges.groupBy(join_key).agg(num_salts).where(col("parts") > 1)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        if not hot_key_count:
            return df.withColumn("parts", lit(1).cast("long"))
        return df.join(hot_keys, join_key, "left").fillna(1, ["parts"])

    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_edges = (
        with_salt_count(edges)
        .select(
            *edges.columns, pmod(xxhash64("source", "target"), "parts").alias("part")
        )
        .repartition(
            min(edges.count() // links_per_part + 1, max_partitions), join_key, "part"
        )
        .sortWithinPartitions(join_key, "part")
    )
    exploded_salts = explode(sequence(lit(0), col("parts") - 1))

    def join_nodes(nodes: DataFrame) -> DataFrame:
        salted_nodes = with_salt_count(
            nodes.withColumnRenamed("id", join_key)
        ).withColumn("part", exploded_salts)
        return salted_edges.join(salted_nodes, [join_key, "part"]).drop("part", "parts")

    with cached(salted_edges):
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        salted_edges.count()
        yield join_nodes

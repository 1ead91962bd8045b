"""Near-duplicate detection and clustering with a Jaccard similarity self-join on word shingles.

1. Texts with the same words are exact duplicates and are collapsed into a single *node*.
2. Nodes whose MinHash signatures match in a band share an LSH bucket. Large buckets are split into
   blocks, and each pair of blocks forms a *tile*, which bounds the work and memory of every task.
3. Within a tile, signatures are compared incrementally. A pair is pruned once the posterior
   probability that it meets the threshold falls below the tolerance (Satuluri and Parthasarathy,
   "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
4. Texts are fetched only for the remaining candidate pairs, to compute their exact similarity.

Intermediate pairs are never materialized as rows. For each node, a tile emits its link count and
the smallest node in its connected component within the tile, which is all that clustering needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from footfall.graph.algorithms import find_component_roots
from footfall.llm.arrays import (
    to_list_array,
    expand_sizes,
    columns_to_numpy,
    chunk_by_size,
    rebatch_by_group,
)
from footfall.llm.corpus import (
    ROW_KEY,
    read_corpus_table,
    row_key,
    checkpoint,
    text_bytes,
    row_struct,
)
from footfall.llm.minhash import VALUE_TYPE, CandidatePruner, SimilarityConfig, jaccard
from footfall.llm.texts import TextBatch, map_texts
from footfall.operators.joins import join_totals, prefilter

# Approximate upper bounds on the number of nodes and shingles per block.
BLOCK_NODES = 512
_BLOCK_SHINGLES = 1 << 19

_PAIRS_PER_BATCH = 1 << 16
_TILE_KEY = ["band", "bucket", "low", "high"]


def _build_nodes(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their `digest`, and each digest's `node`, `copies` and `first` row."""
    sketch = map_texts(config.sketch, "digest binary, size long, signature binary")
    sketched = documents.select("doc_id", *row_key(), sketch.alias("sketch"))
    rows = checkpoint(sketched.select("doc_id", *ROW_KEY, "sketch.*"))
    nodes = rows.groupBy("digest").agg(
        count("*").alias("copies"),
        F.min(struct(*ROW_KEY, "doc_id")).alias("first"),
        first("size").alias("size"),
        first("signature").alias("signature"),
    )
    return rows, checkpoint(nodes.withColumn("node", monotonically_increasing_id()))


def _assign_tiles(
    nodes: DataFrame, config: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return one row per tile member, with its `block` and `signature`."""
    band_width = config.rows * VALUE_TYPE.itemsize
    bands = [
        substring("signature", 1 + band * band_width, band_width)
        for band in range(config.bands)
    ]
    buckets = posexplode(array(*map(xxhash64, bands))).alias("band", "bucket")
    banded = nodes.select("node", "size", buckets)
    num_blocks = greatest(count("*") / block_nodes, F.sum("size") / _BLOCK_SHINGLES)
    shared_buckets = (
        banded.groupBy("band", "bucket")
        .agg(count("*").alias("members"), ceil(num_blocks).alias("blocks"))
        .where("members > 1")
        .select(
            "band", "bucket", least("members", "blocks").cast("int").alias("blocks")
        )
    )
    return (
        checkpoint(join_totals(banded.drop("size"), shared_buckets, ["band", "bucket"]))
        .join(nodes.select("node", "signature"), "node")
        .withColumn("block", pmod(F.hash("node"), col("blocks")))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*_TILE_KEY, "block", "node", "signature")
    )


def _pairs_in_tiles(
    members: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield row index pairs: each pair once in a single-block tile, cross-block pairs otherwise."""
    block, low, high = columns_to_numpy(members, "block", "low", "high")
    sizes = np.diff(bounds)
    ends = np.repeat(bounds[1:], sizes)
    high_sizes = np.repeat(
        np.add.reduceat(block == high, bounds[:-1], dtype=np.int64), sizes
    )
    pair_counts = np.where(
        low == high, ends - np.arange(len(ends)) - 1, high_sizes * (block == low)
    )
    for chunk in chunk_by_size(pair_counts, _PAIRS_PER_BATCH):
        member_idx, offset = expand_sizes(pair_counts[chunk])
        yield np.array([member_idx + chunk.start, ends[chunk][member_idx] - 1 - offset])


def _prune_candidates(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Prune candidate pairs by signature and return the members of the remaining pairs.

    `seat` is a member's index within its tile, and `partners` lists the indices paired with it.
    """
    pruner = CandidatePruner(config)

    def prune(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, bounds in rebatch_by_group(batches, _TILE_KEY):
            columns = pruner.columns(TextBatch.of(members["signature"]).data)
            (band,) = columns_to_numpy(members, "band")
            pairs = _pairs_in_tiles(members, bounds)
            left, right = np.hstack(
                [pruner.survivors(columns, p, band[p[0]]) for p in pairs]
            )
            indices = expand_sizes(np.diff(bounds))[1].astype(np.int32)
            partners = to_list_array(
                np.searchsorted(left, np.arange(len(indices) + 1)), indices[right]
            )
            is_candidate = np.zeros(len(indices), bool)
            is_candidate[left] = is_candidate[right] = True
            indexed = members.select([*_TILE_KEY, "node"]).append_column(
                "seat", pa.array(indices)
            )
            yield indexed.append_column("partners", partners).filter(is_candidate)

    schema = "band int, bucket long, low int, high int, node long, seat int, partners array<int>"
    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "block", "node"
    )
    return checkpoint(sorted_tiles.mapInArrow(prune, schema))


def _candidates(
    documents: DataFrame, nodes: DataFrame, config: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return the members of pruned tiles with their texts, partitioned and sorted by tile."""
    members = _prune_candidates(_assign_tiles(nodes, config, block_nodes), config)
    candidate_nodes = checkpoint(
        nodes.join(members, "node", "left_semi").select("node", "copies", "first.*")
    )
    texts = (
        prefilter(
            documents.select(*row_key(), text_bytes()), candidate_nodes, ["place"]
        )
        .join(candidate_nodes, ROW_KEY)
        .dropDuplicates(ROW_KEY)
        .drop(*ROW_KEY)
    )
    return (
        members.join(texts, "node")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "seat")
    )


def _verify_pairs(
    batches: Iterable[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[tuple]:
    """Yield batches of complete tiles with the row pairs that meet the threshold and their scores."""
    for members, bounds in rebatch_by_group(batches, _TILE_KEY):
        (indices,), texts = columns_to_numpy(members, "seat"), members["bytes"]
        partners = members["partners"]
        left = partners.value_parent_indices().to_numpy()
        partner_indices = partners.flatten().to_numpy()
        pair_bounds = np.searchsorted(left, bounds)
        matched_pairs, matched_scores = [], []
        for tile_start, tile_end, start, stop in zip(
            bounds, bounds[1:], pair_bounds, pair_bounds[1:]
        ):
            right = np.searchsorted(
                indices[tile_start:tile_end], partner_indices[start:stop]
            )
            pairs = np.array([left[start:stop] - tile_start, right])
            scores = jaccard(
                *config.shingle_hashes(TextBatch.of(texts[tile_start:tile_end])), pairs
            )
            is_match = scores >= config.threshold
            matched_pairs.append(pairs[:, is_match] + tile_start)
            matched_scores.append(scores[is_match])
        yield members, np.hstack(matched_pairs), np.concatenate(matched_scores)


def _connected_components(num_rows: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(num_rows)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def find_similar_pairs(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return similar pairs of distinct texts as `doc_id`, a greater `other_id` and `similarity`.

    Exact duplicates are represented by their smallest id. The number of pairs grows quadratically
    with cluster size, so prefer `assign_similarity_classes`, which also documents the edge cases.
    """

    def emit_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, pairs, scores in _verify_pairs(batches, config):
            ids = [members["doc_id"].cast(pa.int64()).take(side) for side in pairs]
            yield pa.record_batch([*ids, scores], ["one", "other", "similarity"])

    candidates = _candidates(
        documents, _build_nodes(documents, config)[1], config, block_nodes
    )
    ids = array_sort(array("one", "other"))
    return candidates.mapInArrow(
        emit_pairs, "one long, other long, similarity double"
    ).select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity")


def _cluster_nodes(
    documents: DataFrame, nodes: DataFrame, config: SimilarityConfig, block_nodes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with their `root` and `linked` document count, and each root's `leader` row."""

    def summarise_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, pairs, _ in _verify_pairs(batches, config):
            node, copies = columns_to_numpy(members, "node", "copies")
            link_counts = np.zeros(len(node), np.int64)
            np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
            columns = {
                "source": node,
                "target": node[_connected_components(len(node), pairs)],
                "linked": link_counts,
            }
            yield pa.record_batch(columns).filter(link_counts > 0)

    candidates = _candidates(documents, nodes, config, block_nodes)
    edges = checkpoint(
        candidates.mapInArrow(summarise_tiles, "source long, target long, linked long")
    )
    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("linked").alias("linked")
    )
    clustered_nodes = checkpoint(
        nodes.select("node", "digest", "copies", "first")
        .join(degrees, "node", "left")
        .join(find_component_roots(edges).toDF("node", "root"), "node", "left")
        .withColumns({"root": coalesce("root", "node"), "linked": zeroifnull("linked")})
    )
    classes = clustered_nodes.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    return clustered_nodes, classes


def assign_similarity_classes(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return `doc_id`, `class_id`, `n_links` and `class_size` for each input row.

    `n_links` counts the other rows that meet the similarity threshold, including exact duplicates.
    A class is a connected component of the similarity graph, and `class_id` is its smallest id.

    Null, empty and whitespace-only texts are duplicates of each other. Rows with null or duplicate
    ids are treated like any other; `class_id` is null only if every id in the class is null.
    Extra columns are ignored, and empty input produces empty output.
    """
    rows, nodes = _build_nodes(documents, config)
    clustered_nodes, classes = _cluster_nodes(documents, nodes, config, block_nodes)
    return rows.join(join_totals(clustered_nodes, classes, ["root"]), "digest").select(
        "doc_id",
        col("leader.doc_id").alias("class_id"),
        (col("linked") + col("copies") - 1).alias("n_links"),
        "class_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep the row with the smallest id in each class from `assign_similarity_classes`.

    All columns are preserved. Ties between rows with the same id and text are broken arbitrarily.
    """
    _, classes = _cluster_nodes(
        documents, _build_nodes(documents, config)[1], config, block_nodes
    )
    return (
        documents.select(row_struct(), *row_key())
        .join(classes.select("leader.*"), ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's class and link count at Jaccard threshold 0.8 on five-word shingles."""
    return assign_similarity_classes(read_corpus_table(spark, tables_dir))

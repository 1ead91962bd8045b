"""Log-frequency Bloom filter that stores quantized counts for a few fields per key.

A count with bit length `n` is inserted `n` times, as levels 1 to `n` of its key and field. A
lookup probes those levels until the first miss (Talbot and Osborne, "Smoothed Bloom Filter
Language Models", 2007). Levels are never underestimated. They are overestimated for about 1% of
keys, and each additional level of error is 100 times less likely.

The filter is split into shards that executors build in parallel. All bits of an insertion fall in
one 64-bit word, so a probe costs a single memory read. A filter too large to broadcast stays
distributed in partitions (`part`) of many shards, and lookup keys are shuffled to them.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, length, lit, pmod, sequence

from footfall.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    group_start_mask,
    expand_sizes,
    mix64,
    number_hashes,
    columns_to_numpy,
)
from footfall.llm.corpus import checkpoint
from footfall.llm.texts import iter_text_slices

FIELDS = 2

_BITS_PER_INSERTION, _BITS_SET = 12, 5
_MIN_SHARD_WORDS = 1 << 6
_MAX_SHARD_WORDS = 1 << 15
_SHARDS_PER_PARTITION = 32
_KEY_BYTES = 8
_KEYS_PER_TASK, _KEYS_AT_ONCE = 1 << 21, 1 << 18

# Precomputed bit masks. Each insertion selects one by hash.
_BIT_PATTERNS = np.bitwise_or.reduce(
    1
    << (
        mix64(np.arange(_BITS_SET << 12, dtype=np.uint64) * GOLDEN_RATIO_64) >> 58
    ).reshape(_BITS_SET, -1)
)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize each count to its bit length."""
    return np.frexp(counts)[1]


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Estimate each level's count as the geometric mean of its minimum and maximum counts."""
    min_counts = 2.0 ** np.arange(-1, 63)
    return np.sqrt(min_counts * (2 * min_counts - 1))[levels]


class Layout(NamedTuple):
    """Filter dimensions: shard count, shard width in words, and shards per partition."""

    shards: int
    width: int
    shards_per_part: int = _SHARDS_PER_PARTITION

    @classmethod
    def holding(cls, num_insertions: int) -> Layout:
        """Return a layout just large enough for counts whose levels sum to `num_insertions`."""
        num_words = num_insertions * _BITS_PER_INSERTION // 64
        num_shards = num_words // _MAX_SHARD_WORDS + 1
        return cls(num_shards, max(num_words // num_shards + 1, _MIN_SHARD_WORDS))

    def size(self) -> int:
        return 8 * self.shards * self.width

    def parts(self) -> int:
        return -(-self.shards // self.shards_per_part)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a constant is much faster than modulo.
        return keys - keys // self.shards * self.shards

    def part_of(self, keys: np.ndarray) -> np.ndarray:
        return self.shard_of(keys) // self.shards_per_part

    def shards_in(self, part_id: int) -> range:
        return range(self.shards)[
            part_id * self.shards_per_part : (part_id + 1) * self.shards_per_part
        ]

    def by_part(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort signed keys by partition and return their partition ids and original indices."""
        part_ids = self.part_of(keys).astype(np.min_scalar_type(self.parts()))
        order = np.argsort(part_ids, stable=True)
        return part_ids[order], order

    def pack(self, keys: np.ndarray, /, **columns: np.ndarray) -> pa.RecordBatch:
        """Return one row per `part` of the signed keys, with its column values packed as bytes."""
        part_ids, order = self.by_part(keys)
        starts = np.flatnonzero(group_start_mask(part_ids))
        bounds = np.append(starts, len(keys))
        packed = {
            name: to_binary_array(bounds, column[order])
            for name, column in columns.items()
        }
        return pa.record_batch({"part": part_ids[starts].astype(np.int64), **packed})

    def locate(
        self, keys: np.ndarray, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's in-shard word index and bit mask, salted by `level * FIELDS + field`."""
        hashes = mix64(keys.view(np.uint64) + salts.astype(np.uint64) * GOLDEN_RATIO_64)
        masks = _BIT_PATTERNS[hashes.view(np.int64) & len(_BIT_PATTERNS) - 1]
        return ((hashes >> 32) * np.uint64(self.width) >> 32).view(np.int64), masks

    def fill(
        self, keys: np.ndarray, fields: np.ndarray | int, counts: np.ndarray
    ) -> np.ndarray:
        """Build one shard's word array from its signed keys, fields and counts."""
        entry_idx, level_idx = expand_sizes(quantize_counts(counts))
        salts = (level_idx + 1) * FIELDS + np.broadcast_to(fields, len(keys))[entry_idx]
        words = np.zeros(self.width, "<u8")
        np.bitwise_or.at(words, *self.locate(keys[entry_idx], salts))
        return words

    def gather(
        self, rows: Iterable[tuple[int, bytes]], first: int, num_shards: int
    ) -> np.ndarray:
        """Concatenate `num_shards` shards starting at `first`, zero-filling any not in `rows`."""
        words = np.zeros((num_shards, self.width), np.uint64)
        for shard, bits in rows:
            words[shard - first] = np.frombuffer(bits, "<u8")
        return words.ravel()

    def probe(
        self, words: np.ndarray, keys: np.ndarray, field: int, first: int = 0
    ) -> np.ndarray:
        """Return each signed key's level for `field`, or 0. `words` starts at shard `first`."""
        levels = np.zeros(len(keys), np.int8)
        active_idx = np.arange(len(keys))
        offsets = (self.shard_of(keys) - first) * self.width
        for level in range(1, 64):
            word_idx, masks = self.locate(keys, np.array([level * FIELDS + field]))
            hits = np.flatnonzero(words[offsets + word_idx] & masks == masks)
            if not len(hits):
                break
            keys = keys[hits]
            offsets = offsets[hits]
            active_idx = active_idx[hits]
            levels[active_idx] = level
        return levels

    def read(self, words: np.ndarray, keys: np.ndarray, first: int = 0) -> np.ndarray:
        """Return one row of field levels per key. Keys missing the first field get all zeros."""
        levels = np.zeros((len(keys), FIELDS), np.int8)
        levels[:, 0] = self.probe(words, keys, 0, first)
        hits = np.flatnonzero(levels[:, 0] > 0)
        for field in range(1, FIELDS):
            levels[:, field][hits] = self.probe(words, keys[hits], field, first)
        return levels

    def reply(
        self, words: np.ndarray, requests: pa.Array, first: int = 0
    ) -> pa.ChunkedArray:
        """Look up each request's packed keys and return their packed levels, one byte per field.

        Requests get smaller as the partition count grows, so they are probed in batches. Keys are
        deduplicated per batch, so frequent keys, which have the most levels, are probed once.
        """
        responses = []
        for _, batch in iter_text_slices(requests, _KEYS_AT_ONCE * _KEY_BYTES):
            keys, inverse = number_hashes(np.frombuffer(batch.data, "<i8"))
            levels = self.read(words, keys, first)
            responses.append(
                to_binary_array(
                    batch.bounds // _KEY_BYTES * FIELDS, levels.take(inverse, 0)
                )
            )
        return pa.chunked_array(responses, pa.binary())


class LogFrequencyFilter(NamedTuple):
    """Bloom filter backed by a checkpointed DataFrame with `shard` and `bits` columns."""

    table: DataFrame
    layout: Layout

    @classmethod
    def build(
        cls, counts_df: DataFrame, layout: Layout | None = None
    ) -> LogFrequencyFilter:
        """Build a filter of `times` counts per 64-bit `key` and `field`, sized to fit by default."""
        counts_df = counts_df.where("times > 0").select("key", "field", "times")
        if layout is None:
            layout = Layout.holding(
                counts_df.select(F.sum(length(F.bin("times")))).first()[0] or 0
            )

        def build_shard(entries: pa.Table) -> pa.Table:
            bits = layout.fill(*columns_to_numpy(entries, "key", "field", "times"))
            return pa.table({"shard": entries["shard"][:1], "bits": [bits.tobytes()]})

        grouped = counts_df.withColumn("shard", pmod("key", layout.shards)).groupBy(
            "shard"
        )
        return cls(
            checkpoint(grouped.applyInArrow(build_shard, "shard long, bits binary")),
            layout,
        )

    def load(self) -> np.ndarray:
        """Collect the full word array to the driver. Check `layout.size()` first."""
        return self.layout.gather(self.table.toLocalIterator(), 0, self.layout.shards)

    def answer(self, requests_df: DataFrame, expected_keys: int) -> DataFrame:
        """Look up each request's packed `keys` in its `part`; return `levels`, one byte per field.

        Each response carries the `asker` and `part` of its request. Keys missing the first field
        get all zeros. Each partition is replicated across enough tasks to handle its share of
        `expected_keys`.
        """
        layout = self.layout
        shards_per_part = self.layout.shards_per_part
        num_replicas = max(expected_keys // (layout.parts() * _KEYS_PER_TASK), 1)
        replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
        shards_df = self.table.withColumn("part", expr(f"shard div {shards_per_part}"))

        def probe_partition(requests: pa.Table, shards: pa.Table) -> pa.Table:
            first = (
                requests["part"][0].as_py() * shards_per_part if len(requests) else 0
            )
            shard_rows = zip(
                shards["shard"].to_pylist(),
                (bits.as_buffer() for bits in shards["bits"]),
            )
            words = layout.gather(
                shard_rows if len(requests) else [], first, shards_per_part
            )
            levels = layout.reply(words, requests["keys"].combine_chunks(), first)
            return requests.select(["asker", "part"]).append_column("levels", levels)

        return (
            requests_df.withColumn("lane", pmod(F.hash("asker"), num_replicas))
            .groupBy("part", "lane")
            .cogroup(shards_df.withColumn("lane", replica_id).groupBy("part", "lane"))
            .applyInArrow(probe_partition, "asker long, part long, levels binary")
        )

"""Tokenize documents and split the token ids into pieces that fit the sequence length."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    inline_outer,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
)
from tokenizers import Tokenizer

from footfall.functions.logic import let
from footfall.llm.arrays import to_binary_array, to_list_array, sizes_to_bounds
from footfall.llm.corpus import CachedBroadcast, text_bytes
from footfall.llm.texts import SLICE_BYTES, WHITE_SPACE, TextBatch, iter_batch_slices

# Token ids are packed into a binary value as little-endian unsigned 32-bit integers.
ID_BYTES = 4
_ID_TYPE = "<u4"

_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_BATCH = 512
_WORDWISE_BYTES = 4 << 20


class _Encoder:
    """A tokenizer built lazily once per worker, with a worker-local cache of encoded words."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._remembered: list[pa.RecordBatch] = []

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so the library's own threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_words(self, words: pa.BinaryArray) -> Iterator[pa.BinaryArray]:
        """Yield per-word token ids in batches. Encoding a batch as one string halves the time."""
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = words[start : start + _WORDS_PER_BATCH].to_numpy(
                zero_copy_only=False
            )
            decoded = [word.decode(errors="replace") for word in batch]
            encoding = self._tokenizer.encode(
                " ".join(decoded), add_special_tokens=False
            )
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            word_starts = sizes_to_bounds(np.fromiter(map(len, decoded), np.int64) + 1)
            ids = np.array(encoding.ids, _ID_TYPE)
            yield to_binary_array(np.searchsorted(token_starts, word_starts), ids)

    def _recall(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode distinct words through the cache, evicting its newer half when it is full."""
        if sum(batch.nbytes for batch in self._remembered) > _MAX_CACHE_BYTES:
            del self._remembered[len(self._remembered) // 2 :]
        cache = pa.Table.from_batches(self._remembered, _WORD_CACHE_SCHEMA)
        word_indices = pc.index_in(cache["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )
        new_words = words.take(miss_indices)
        new_ids = pa.chunked_array(
            self._encode_words(new_words), pa.binary()
        ).combine_chunks()
        self._remembered.append(
            pa.record_batch([new_words, new_ids], _WORD_CACHE_SCHEMA)
        )
        ids = pa.concat_arrays(
            [*cache["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def whole(self, texts: TextBatch) -> pa.BinaryArray:
        decoded = [
            texts.data[a:b].decode(errors="replace") for a, b in pairwise(texts.bounds)
        ]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return pa.array(
            [np.array(encoding.ids, _ID_TYPE).tobytes() for encoding in encodings]
        )

    def wordwise(self, texts: TextBatch) -> pa.BinaryArray:
        data = np.frombuffer(texts.data, np.uint8)
        punct_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        words = texts.words(
            WHITE_SPACE, punct_offsets[data[punct_offsets - 1] - ord("a") < 26]
        )
        dict_encoded = words.spelled().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(to_list_array(words.bounds, ids), b"")


def tokenize(
    documents: DataFrame, tokenizer_file: str, eos_id: int, wordwise: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, followed by `eos_id`.

    `tokenizer_file` is a `tokenizers` JSON file and is only read on the driver. Set `wordwise` only
    if the tokenizer splits on whitespace, discards it, and also splits between a letter and a
    period or comma. Each distinct word is then encoded once and cached, which produces the same ids
    several times faster.

    A null or empty text yields only `eos_id`. Rows with a null or duplicate `doc_id` are all kept,
    and extra columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = CachedBroadcast(documents.sparkSession, _Encoder(tokenizer_json))

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.value.wordwise if wordwise else encoder.value.whole
        for batch, texts in iter_batch_slices(
            batches, _WORDWISE_BYTES if wordwise else SLICE_BYTES
        ):
            yield pa.record_batch({"doc_id": batch["doc_id"], "bytes": encode(texts)})

    text_df = documents.select("doc_id", text_bytes())
    ids = concat("bytes", lit(eos_id.to_bytes(ID_BYTES, "little")))
    return text_df.mapInArrow(encode_partition, text_df.schema).select(
        "doc_id", ids.alias("ids")
    )


def split_into_pieces(tokenized: DataFrame, max_tokens: int) -> DataFrame:
    """Split each document into pieces of `max_tokens` tokens; only the last one may be shorter.

    Each output row has the `doc_id`, the piece's `start` offset in the document, its `length` and
    `ids`, and the document's total token count as `doc_tokens`.
    """
    doc_tokens = col("doc_tokens")

    def build_piece(ids: Column, start: Column) -> Column:
        piece_ids = substring(
            ids, (start * ID_BYTES + 1).cast("int"), max_tokens * ID_BYTES
        )
        length = least(doc_tokens - start, lit(max_tokens))
        return struct(
            start.alias("start"), length.alias("length"), piece_ids.alias("ids")
        )

    # Spark copies a binary column on every read, so bind the ids once and reuse them for all pieces.
    starts = sequence(lit(0), doc_tokens - 1, lit(max_tokens))
    pieces = let(
        col("ids"), lambda ids: transform(starts, lambda start: build_piece(ids, start))
    )
    with_counts = tokenized.withColumn(
        "doc_tokens", (octet_length("ids") / ID_BYTES).cast("long")
    )
    return with_counts.select("doc_id", inline_outer(pieces), doc_tokens)

"""Document fingerprinting with closed syncmers, using only native DataFrame functions.

A k-mer is a sequence of `k` symbols (words by default). It is a closed syncmer if its first or last
s-mer has the minimum hash of all its s-mers (Edgar, "Syncmers Are More Sensitive than Minimizers
for Selecting Conserved k-mers in Biological Sequences", 2021). Selection depends only on the k-mer,
so it is an anchor in every text that contains it, regardless of context. About `2 / (k - s + 1)` of
k-mers are selected, and any shared sequence of `2k - s - 1` symbols contains an anchor.

Word-level syncmers are too coarse for short texts and for scripts without spaces, so fingerprints
also include character-level syncmers for short texts and for very long words in other texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    count,
    flatten,
    get,
    inline_outer,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.functions.logic import let
from footfall.llm.corpus import text_or_empty

# Regexes matching a single symbol. Use CHARACTER to locate passages in scripts without spaces.
WORD, CHARACTER = r"\S+", r"(?s)."

# Words at least this long (about 11 Chinese or Japanese characters) are usually phrases or data.
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class SyncmerConfig:
    """Syncmer parameters: k-mer length, s-mer length and the regex that matches a symbol."""

    k: int = 8
    s: int = 2
    symbol: str = WORD

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be at least 1 and less than k")

    def anchors(self, text: Column) -> Column:
        """Return the text's closed syncmers in order, as structs of 0-based `position` and `hash`.

        A text that is null or too short to have a syncmer gets one anchor covering all its symbols.
        """

        def hash_window(symbols: Column, start: Column, length: int) -> Column:
            return xxhash64(*[get(symbols, start + i) for i in range(length)])

        def is_closed(smers: Column, start: Column) -> Column:
            window = [smers[start + i] for i in range(self.k - self.s + 1)]
            return least(window[0], window[-1]) == least(*window)

        def make_anchor(position: Column, hash_value: Column) -> Column:
            return struct(position.alias("position"), hash_value.alias("hash"))

        def select_anchors(symbols: Column) -> Column:
            last = size(symbols) - self.k
            syncmer_starts = let(
                transform(
                    symbols, lambda _, start: hash_window(symbols, start, self.s)
                ),
                lambda smers: F.filter(
                    sequence(lit(0), last), lambda i: is_closed(smers, i)
                ),
            )
            return let(
                when(last >= 0, syncmer_starts),
                lambda starts: when(
                    array_size(starts) > 0,
                    transform(
                        starts,
                        lambda i: make_anchor(i, hash_window(symbols, i, self.k)),
                    ),
                ).otherwise(array(make_anchor(lit(0), xxhash64(symbols)))),
            )

        raw_symbols = regexp_extract_all(coalesce(text, lit("")), lit(self.symbol), 0)
        return let(
            transform(raw_symbols, lambda symbol: xxhash64(symbol)), select_anchors
        )

    def fingerprint(self, text: Column) -> Column:
        """Return the top 32 bits of each anchor hash, in order, as a space-separated hex string.

        Character-level anchors are appended for segments where word-level anchors are too coarse.
        """
        anchors = self.anchors(text)
        if self.symbol == WORD:
            char_anchors = transform(
                self._coarse_parts(text), lambda part: _CHARACTER_SYNCMERS.anchors(part)
            )
            anchors = concat(anchors, flatten(char_anchors))
        hex_hashes = transform(anchors, lambda x: F.hex(shiftrightunsigned(x.hash, 32)))
        return array_join(hex_hashes, " ")

    def _coarse_parts(self, text: Column) -> Column:
        """Return the segments of the text that need character-level anchors.

        These are the long words, or all words joined into one segment if the text is too short to
        guarantee an anchor in each half.
        """

        def select_segments(words: Column) -> Column:
            is_short = size(words).between(1, 2 * (2 * self.k - self.s - 1) - 1)
            long_words = F.filter(
                words, lambda word: octet_length(word) >= _LONG_WORD_BYTES
            )
            return when(is_short, array(array_join(words, " "))).otherwise(long_words)

        return let(
            regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0), select_segments
        )


_CHARACTER_SYNCMERS = SyncmerConfig(k=8, s=4, symbol=CHARACTER)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of the anchor sets of two fingerprints."""
    return let(
        array(split(left, " "), split(right, " ")),
        lambda pair: size(array_intersect(pair[0], pair[1]))
        / size(array_union(pair[0], pair[1])),
    )


def fingerprint_documents(
    documents: DataFrame, config: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Return `doc_id` and the full-text `fingerprint` for each row.

    Identical texts have identical fingerprints, and null text is treated as empty. Null and
    duplicate ids are preserved, extra columns are ignored, and empty input gives empty output.
    """
    return documents.select(
        "doc_id", config.fingerprint(text_or_empty()).alias("fingerprint")
    )


def extract_anchors(
    documents: DataFrame, config: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Explode documents into one row per anchor, with `doc_id`, `position` and `hash`."""
    return documents.select("doc_id", inline_outer(config.anchors(text_or_empty())))


def locate_passages(
    documents: DataFrame, passages: DataFrame, config: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Find full or partial matches of `passages` (`passage_id`, `text`) in the documents.

    Shared anchors with the same relative offset form one match. Each match has `passage_id`,
    `doc_id`, `passage_start`, `doc_start`, `length` (from the first anchor to the end of the last)
    and the number of `anchors`. Positions and lengths are measured in symbols. Passages with no
    symbols are skipped.
    """
    passage_anchors = passages.where(text_or_empty().rlike(config.symbol)).select(
        "passage_id",
        inline_outer(config.anchors(text_or_empty())).alias("offset", "hash"),
    )
    return (
        extract_anchors(documents, config)
        .join(passage_anchors, "hash")
        .groupBy(
            "passage_id", "doc_id", (col("position") - col("offset")).alias("shift")
        )
        .agg(
            F.min("offset").alias("passage_start"),
            F.min("position").alias("doc_start"),
            (F.max("offset") - F.min("offset") + config.k).alias("length"),
            count("*").alias("anchors"),
        )
        .drop("shift")
    )

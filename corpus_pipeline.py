"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, tables_dir)`, where `docs` is the previous stage's output and
`tables_dir` contains the `labels` and `benchmark` tables. All stages but the last preserve their
input columns, including extra ones. Null text is treated as empty; empty input gives empty output.

`spark-submit corpus_pipeline.py TABLES OUTPUT` runs the pipeline and writes the sequences.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.corpus import read_corpus_table, checkpoint
from footfall.llm.decontamination import decontaminate
from footfall.llm.line_dedup import drop_template_lines
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.packing import assemble_sequences, build_document_pieces, pack
from footfall.llm.toxicity import drop_toxic, train_from_labels
from footfall.scratch import clear_scratch
from footfall.session import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Train a toxicity classifier from the labels and drop the documents it flags.

    Predictions depend only on a row's text, not its id. With no toxic labels, all rows are kept.
    """
    return drop_toxic(
        docs, train_from_labels(docs, read_corpus_table(spark, tables_dir, "labels"))
    )


def strip_boilerplate(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Remove recurring template lines, and drop documents that contain nothing else.

    Each template is kept in its first document. Near duplicates also share lines, so otherwise no
    member of a cluster would reach the next stage intact. Null text stays null.
    """
    return drop_template_lines(docs, keep_first=True)


def keep_one_per_class(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster; texts without words form one cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or a shorter item in full."""
    return decontaminate(docs, read_corpus_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Split each row's token `ids` into chunks and assign them positions in 2,048-token sequences.

    Empty text produces only the end token.
    """
    return pack(build_document_pieces(docs))


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing after each one."""
    docs = read_corpus_table(spark, tables_dir)
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, tables_dir))
    return docs


def main() -> None:
    """Clean a corpus and write it as padded training sequences, one per row."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    options = parser.parse_args()
    spark = build_session("footfall corpus")
    assemble_sequences(run(spark, options.tables)).write.parquet(options.output)
    clear_scratch(spark)


if __name__ == "__main__":
    main()

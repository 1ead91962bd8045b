"""Boilerplate line removal, including lines that differ only in a date, name or number.

Lines are parsed like log messages, using a fixed-depth tree (He et al., "Drain: An Online Log
Parsing Approach with Fixed Depth Tree", 2017). Tokens that look like variables are masked with
wildcards. The tree groups lines first by token count and then by their leading tokens. Within each
leaf, a token that is too rare at its position is treated as a variable field and also masked.
In a large leaf, field values can be frequent too, so similar templates are then merged: each keeps
only as many of its most frequent tokens as the similarity threshold requires.
Using aggregate counts instead of merging lines incrementally makes the templates independent of
document order. The implementation uses only native DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    element_at,
    explode,
    flatten,
    get,
    length,
    lit,
    posexplode,
    posexplode_outer,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.llm.corpus import (
    ROW_KEY,
    read_corpus_table,
    row_key,
    checkpoint,
    row_struct,
    text_or_empty,
)
from footfall.operators.columns import with_computed_once
from footfall.operators.joins import join_totals, prefilter

WILDCARD = "<*>"

# Tokens that contain a digit or are part of an email address or URL are treated as variables.
_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parameters for grouping lines into templates and classifying them as boilerplate.

    A template is recurring if it appears in at least `min_texts` distinct texts, so exact duplicate
    documents do not turn their lines into boilerplate. Fields are generalised only if at least the
    fraction `similarity` of a line's tokens remains; otherwise the line is its own template.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_texts: int = 5


def _mask_token(token: Column) -> Column:
    return when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(token)


def _tokenize_lines(documents: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return one row per non-blank line, with its line number, `tokens` and parse tree `leaf`."""
    normalized_text = text_or_empty()
    for whitespace in "\t\r\v\f":
        normalized_text = replace(normalized_text, lit(whitespace), lit(" "))
    lines = documents.select(*row_key(), split(normalized_text, "\n").alias("lines"))
    lines = lines.select(*ROW_KEY, posexplode_outer("lines").alias("line", "content"))
    lines = with_computed_once(lines, "tokens", array_remove(split("content", " "), ""))
    prefix = transform(F.slice("tokens", 1, config.leading_tokens), _mask_token)
    return lines.where(size("tokens") > 0).select(
        *ROW_KEY, "line", "tokens", xxhash64(size("tokens"), prefix).alias("leaf")
    )


def _get_candidate_lines(documents: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return candidate boilerplate lines, with masked `tokens` and their hash as `shape`."""
    lines = _tokenize_lines(documents, config)
    text_count = count_distinct("variant").alias("texts")
    frequent_leaves = checkpoint(
        lines.groupBy("leaf").agg(text_count).where(col("texts") >= config.min_texts)
    )
    return checkpoint(
        prefilter(lines, frequent_leaves, ["leaf"])
        .join(frequent_leaves, "leaf", "left_semi")
        .withColumn("tokens", transform("tokens", _mask_token))
        .withColumn("shape", xxhash64("tokens"))
    )


def _with_wildcards() -> Column:
    """Build a template from `tokens`, masking every position not in the sorted `constant` array."""

    def prepend_wildcards(position: Column, index: Column) -> Column:
        num_wildcards = position - coalesce(get("constant", index - 1) + 1, lit(0))
        return concat(
            array_repeat(lit(WILDCARD), num_wildcards), array(get("tokens", position))
        )

    segment_ends = array_append("constant", size("tokens"))
    return array_join(flatten(transform(segment_ends, prepend_wildcards)), " ")


def _select_constant_positions(
    drafts: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Select each draft template's `constant` positions by token frequency within its `group`.

    Takes the most frequent tokens until the similarity threshold is met, including ties. `pivot`
    identifies the rarest selected token, which best distinguishes the line from others.
    """
    fields = drafts.select("*", explode("constant").alias("pos")).select(
        "draft",
        "texts",
        "pos",
        size("tokens").alias("length"),
        xxhash64("group", "pos", get("tokens", col("pos"))).alias("field"),
    )
    field_counts = fields.groupBy("field").agg(F.sum("texts").alias("votes"))
    ranked = sort_array(collect_list(struct("votes", "pos", "field")), asc=False)
    cutoffs = F.filter(
        "ranked", lambda _, i: (i + 1) / col("length") >= config.similarity
    )
    by_draft = join_totals(fields, field_counts, ["field"]).groupBy("draft", "length")
    by_draft = with_computed_once(
        by_draft.agg(ranked.alias("ranked")), "least", get(cutoffs, 0).votes
    )
    constant_tokens = F.filter("ranked", lambda token: token.votes >= col("least"))
    return by_draft.select(
        "draft",
        sort_array(constant_tokens.pos).alias("constant"),
        element_at(constant_tokens, -1).field.alias("pivot"),
    )


def _merge_templates(drafts: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the `merged` template for each `draft`. The input `group` is the draft's leaf.

    Token frequencies are compared within a line, so the result is independent of corpus size. They
    are recomputed per pivot, since different templates in a leaf may share field values.
    """
    groups = _select_constant_positions(drafts, config).select(
        "draft", col("pivot").alias("group")
    )
    regrouped = checkpoint(drafts.drop("group").join(groups, "draft"))
    return (
        regrouped.select("draft", "tokens")
        .join(_select_constant_positions(regrouped, config), "draft")
        .select("draft", _with_wildcards().alias("merged"))
    )


def _extract_templates(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Map each masked line hash (`shape`) to its `template`."""
    shape_counts = lines.groupBy("shape").agg(count_distinct("variant").alias("texts"))
    shapes = checkpoint(
        lines.select("shape", "leaf", "tokens")
        .dropDuplicates(["shape"])
        .join(shape_counts, "shape")
    )
    fields = shapes.select("shape", "leaf", "texts", posexplode("tokens")).select(
        "shape", "texts", "pos", xxhash64("leaf", "pos", "col").alias("field")
    )
    field_counts = fields.groupBy("field").agg(F.sum("texts").alias("votes"))
    constant_positions = (
        join_totals(
            fields,
            field_counts.where(col("votes") >= config.min_texts),
            ["field"],
            "left_semi",
        )
        .groupBy("shape")
        .agg(sort_array(collect_list("pos")).alias("constant"))
    )

    meets_threshold = array_size("constant") / size("tokens") >= config.similarity
    template = when(meets_threshold, _with_wildcards()).otherwise(
        array_join("tokens", " ")
    )
    shape_drafts = checkpoint(
        shapes.join(constant_positions, "shape", "left")
        .withColumns(
            {"template": template, "constant": when(meets_threshold, col("constant"))}
        )
        .withColumn("draft", xxhash64("template"))
        .drop("tokens")
    )
    drafts = (
        shape_drafts.where(col("constant").isNotNull())
        .groupBy("draft", col("leaf").alias("group"), "template")
        .agg(
            F.sum("texts").alias("texts"),
            F.min(struct(size("constant"), "constant")).constant.alias("constant"),
        )
        .select(
            "draft",
            "group",
            "texts",
            "constant",
            split("template", " ").alias("tokens"),
        )
    )
    return join_totals(
        shape_drafts, _merge_templates(checkpoint(drafts), config), ["draft"], "left"
    ).select("shape", coalesce("merged", "template").alias("template"))


def _parse(
    documents: DataFrame, config: TemplateTreeConfig
) -> tuple[DataFrame, DataFrame]:
    """Return lines with their `template_id`, and recurring templates with their first document."""
    lines = _get_candidate_lines(documents, config)
    templates = checkpoint(
        _extract_templates(lines, config).withColumn(
            "template_id", xxhash64("template")
        )
    )
    occurrences = lines.join(templates, "shape").select(*ROW_KEY, "line", "template_id")
    recurring = (
        occurrences.groupBy("template_id")
        .agg(
            count_distinct("variant").alias("n_texts"),
            count("*").alias("n_lines"),
            F.min(struct(*ROW_KEY)).alias("first"),
        )
        .where(col("n_texts") >= config.min_texts)
    )
    template_lookup = templates.groupBy("template_id").agg(
        F.min("template").alias("template")
    )
    return occurrences, recurring.join(template_lookup, "template_id", "left")


def find_recurring_templates(
    documents: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return each recurring `template` with its distinct text count and line count."""
    return _parse(documents, config)[1].select("template", "n_texts", "n_lines")


def _rewrite_documents(
    documents: DataFrame, config: TemplateTreeConfig, keep_first: bool
) -> DataFrame:
    """Return each original `row` with its cleaned `text`, `n_lines` and `dropped` line numbers."""
    occurrences, recurring = _parse(documents, config)
    lines_to_drop = join_totals(
        occurrences, recurring.select("template_id", "first"), ["template_id"]
    )
    if keep_first:
        lines_to_drop = lines_to_drop.where(col("variant") != col("first.variant"))
    dropped_indices = sort_array(collect_set("line")).alias("dropped")
    rows = documents.select(row_struct(), *row_key()).join(
        checkpoint(lines_to_drop.groupBy(*ROW_KEY).agg(dropped_indices)),
        ROW_KEY,
        "left",
    )

    text = col("row.text").cast("string")
    rows = with_computed_once(rows, "lines", split(text, "\n"))
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(transform(kept_indices, lambda i: get("lines", i)), "\n")
    return rows.select(
        "row",
        when(col("dropped").isNotNull(), cleaned_text).otherwise(text).alias("text"),
        when(text != "", size("lines")).otherwise(0).alias("n_lines"),
        coalesce("dropped", array().cast("array<int>")).alias("dropped"),
    )


def find_template_lines(
    documents: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_lines`, 0-based `dropped` line numbers and cleaned `text` for each row.

    Text is split on line feeds, and lines with a recurring template are dropped. With `keep_first`,
    they are kept in the lowest-id text containing the template and in its exact duplicates. Blank
    lines are always kept, and kept lines are not modified.

    Null text stays null and, like empty text, has zero lines. Identical texts get identical
    results, even with null or duplicate ids. Extra columns are ignored, and empty input gives empty
    output.
    """
    rewritten = _rewrite_documents(
        documents.select("doc_id", "text"), config, keep_first
    )
    return rewritten.select("row.doc_id", "n_lines", "dropped", "text")


def drop_template_lines(
    documents: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove the lines identified by `find_template_lines`, preserving all other columns.

    A row is dropped if removing lines leaves only whitespace. `n_chars`, if present, is recomputed
    for rows whose text changed.
    """
    is_changed = size("dropped") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        n_chars = length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, n_chars).otherwise(col("row.n_chars"))
        )
    rewritten = with_computed_once(
        _rewrite_documents(documents, config, keep_first), "new", row
    )
    return rewritten.where(~is_changed | col("new.text").rlike(r"\S")).select("new.*")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all documents, removing lines whose template occurs in five or more distinct texts."""
    cleaned = find_template_lines(read_corpus_table(spark, tables_dir))
    return cleaned.select(
        "doc_id", "n_lines", size("dropped").alias("n_dropped"), "dropped", "text"
    )

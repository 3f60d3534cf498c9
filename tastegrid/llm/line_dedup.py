"""Removing passages that repeat anywhere in a corpus, as overlapping windows of lines. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tastegrid.functions.sizes import total_bytes_sql
from tastegrid.llm.corpus import IDENTITY_COLUMNS, WHITE_SPACE, with_row_identity
from tastegrid.operators.joins import UNBOUNDED, join_lookup
from tastegrid.settings import require
from tastegrid.sources.scratch import staged, materialize_with_metrics

# Windows in order of their lines make one span for as long as each overlaps or touches the one before.
_MERGED_SPANS_SQL = """
    zip_with(
        filter(windows, (this, i) -> coalesce(get(windows, i - 1).last + 1 < this.first, true)),
        filter(windows, (this, i) -> coalesce(this.last + 1 < get(windows, i + 1).first, true)),
        (opening, closing) -> named_struct('first', opening.first, 'last', closing.last)
    )
"""

# The lines before each span, and those after the last.
_KEPT_LINES_SQL = """
    flatten(zip_with(
        array_prepend(removed.last, 0),
        array_append(removed.first, size(lines) + 1),
        (after, before) -> slice(lines, after + 1, before - after - 1)
    ))
"""


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """For each row of `doc_id, text`: `doc_id`, the remaining `text`, `n_lines`, `n_removed` and the spans `removed`.

    Lines end at line feeds. A window is `window` consecutive lines that aren't blank, compared without the white
    space around them. The first occurrence of a window, by `doc_id` and then by line, is the original. Every later
    one, in any document or in the same, is removed with the blank lines inside it. `removed` lists the merged spans
    by their `first` and `last` line, counted from 1. All other lines stay as they were, in texts of any length.

    A text with fewer lines than a window is never changed. A null text stays null and has no lines; an empty one has
    one. A full copy becomes empty. Null ids come last, and texts that share an id are ordered by their hash. Rows
    equal in id and text are one document and get the same result. Other columns are ignored; no rows give none.
    """
    return _rewrite_documents(docs, window).selectExpr(
        "document.doc_id",
        "text",
        "bigint(coalesce(array_size(lines), 0)) AS n_lines",
        "aggregate(removed, 0L, (total, span) -> total + span.last - span.first + 1) AS n_removed",
        "removed",
    )


def deduplicate_document_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """The rows with all their columns and the `text` of `remove_repeated_lines`, less those that it leaves blank."""
    survivors = _rewrite_documents(docs, window).filter(
        (size("removed") == 0) | (_trim_whitespace(col("text")) != "")
    )
    return survivors.select(
        col("document").withField("text", col("text")).alias("document")
    ).select("document.*")


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def _hash_line_windows(rows: DataFrame, window: int) -> DataFrame:
    """One row for each window: its document, its `first` and `last` line, and a 128-bit hash as `high, low`."""

    def describe(line: Column, index: Column) -> Column:
        contents = [
            col("filled")[index + offset]["content"] for offset in range(window)
        ]
        return struct(
            xxhash64(lit(1), *contents).alias("high"),
            xxhash64(lit(2), *contents).alias("low"),
            line["number"].alias("first"),
            col("filled")[index + window - 1]["number"].alias("last"),
        )

    numbered = transform(
        split("document.text", "\n"),
        lambda line, index: struct(
            (index + 1).alias("number"), _trim_whitespace(line).alias("content")
        ),
    )
    lined = rows.select(
        *IDENTITY_COLUMNS,
        F.filter(numbered, lambda line: line["content"] != "").alias("filled"),
    )
    openers = F.slice("filled", 1, greatest(size("filled") - window + 1, lit(0)))
    return lined.select(*IDENTITY_COLUMNS, inline(transform(openers, describe)))


def _rewrite_documents(docs: DataFrame, window: int) -> DataFrame:
    """Each packed `document` with its `lines`, the spans `removed`, and the `text` that is left."""
    require(window >= 1, "window must be at least 1")
    rows = with_row_identity(docs)
    key = ["high", "low"]
    occurrence = struct(*IDENTITY_COLUMNS, "first")
    with staged(_hash_line_windows(rows, window)) as windows:
        counted = windows.groupBy(key).agg(
            F.min(occurrence).alias("original"), count("*").alias("n_rows")
        )
        with staged(counted.filter("n_rows > 1")) as repeated:
            spans = (
                join_lookup(
                    windows,
                    repeated.drop("n_rows"),
                    key,
                    UNBOUNDED,
                    key_counts=repeated,
                )
                .filter(occurrence != col("original"))
                .groupBy(IDENTITY_COLUMNS)
                .agg(sort_array(collect_set(struct("first", "last"))).alias("windows"))
                .selectExpr(*IDENTITY_COLUMNS, f"{_MERGED_SPANS_SQL} AS removed")
            )
            spans, measured = materialize_with_metrics(
                spans, "spans", n_bytes=total_bytes_sql(spans)
            )

    marked = join_lookup(rows, spans, IDENTITY_COLUMNS, measured["n_bytes"], "left")
    text = when(isnull("removed"), col("document.text")).otherwise(
        array_join(expr(_KEPT_LINES_SQL), "\n")
    )
    return marked.withColumn("lines", split("document.text", "\n")).select(
        "document",
        "lines",
        text.alias("text"),
        coalesce("removed", array()).alias("removed"),
    )

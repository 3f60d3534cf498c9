"""Document conventions shared by the operators: word splitting, ordering and row identity."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    isnull,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Columns added by `with_row_identity`.
IDENTITY_COLUMNS = ["place", "digest"]

_MAX_SORT_KEY = (1 << 63) - 1


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def top_k_words(counts: DataFrame, k: int) -> pa.Table:
    """Return the top `k` rows of a materialized `word, n` table, ordered by descending count and then by word.

    A plain top-k would send `k` rows from every partition to a single task. To avoid that, rows are first filtered by
    a minimum count taken from a log-scale histogram, which has at most a few hundred rows.
    """
    count_bin = floor(8 * log2("n"))
    min_bin, n_words = 0, 0
    for min_bin, bin_size in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        n_words += bin_size
        if n_words >= k:
            break
    return (
        counts.filter(count_bin >= min_bin)
        .orderBy(desc("n"), "word")
        .limit(k)
        .toArrow()
    )


def with_row_identity(docs: DataFrame) -> DataFrame:
    """Pack each row into a `document` struct and add the non-null `IDENTITY_COLUMNS`.

    The struct prevents name collisions between the caller's columns and an operator's. The identity columns order
    documents by `doc_id`, nulls last, and then by text hash. Rows that match on both are the same document.
    """
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_SORT_KEY)).alias("place"),
        xxhash64(isnull("doc_id"), isnull("text"), "text").alias("digest"),
        struct("*").alias("document"),
    )

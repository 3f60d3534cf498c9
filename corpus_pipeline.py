"""Pipeline that turns raw documents into the token ids of a training mixture.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
the columns of `documents`. `run` checkpoints each result as Parquet in the shared checkpoint directory and reads it
back, so losing an executor recomputes at most part of one stage.

No stage truncates long texts, and empty input gives empty output. Extra columns, whatever their names, are passed
through until the last stage drops them. Tie-breaking is documented on each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tastegrid.llm.language import LanguageProfiles
from tastegrid.llm.line_dedup import deduplicate_document_lines
from tastegrid.llm.queries import (
    MIX_BUDGET,
    read_texts,
    build_default_codec,
    build_default_mixture,
)
from tastegrid.llm.simhash import drop_near_duplicates
from tastegrid.sources.scratch import materialize

# Text that only shares an alphabet, such as base64, scores about 0.3, and 95% of documents in an unseen language score
# below 0.42. Documents in a known language were measured at 0.53 or more. The threshold is the midpoint of that gap.
MIN_LANGUAGE_SCORE = 0.48


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents and drop the documents that match none of them.

    Null, empty and letterless texts are dropped, as is every row if no document has a label. A missing label, source
    or id does not cause a row to be dropped. Retained rows, including duplicates, keep all their columns.
    """
    return LanguageProfiles.fit(docs).keep_identified(docs, MIN_LANGUAGE_SCORE)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen three-line windows, drop documents left blank, and recompute `n_chars`.

    Null, empty and shorter texts are unchanged. Rows with the same id and text get the same result.
    """
    return deduplicate_document_lines(docs, window=3).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to their target weights. A row appears 0, 1 or 2 times, with the same id."""
    return build_default_mixture(docs).take(docs, MIX_BUDGET)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids` (empty for null or empty text) and whether they decode to the original text."""
    encoded_df = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        build_default_codec(docs).round_trip("text").alias("coded"),
    )
    metric_exprs = [
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.decoded = coalesce(text, '') AS round_trips",
    ]
    return encoded_df.selectExpr("doc_id", "lang", "source", "coded.ids", *metric_exprs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_passages),
    ("simhash_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

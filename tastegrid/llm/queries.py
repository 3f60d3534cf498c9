"""Corpus operators with their production settings. Each query takes a session and a directory of standard tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, sha2, size

from tastegrid.llm import cross_polytope, html_text, line_dedup, simhash
from tastegrid.llm.bpe import Codec, find_frequent_words
from tastegrid.llm.byte_bpe import ByteBpe
from tastegrid.llm.language import LanguageProfiles
from tastegrid.llm.language_model import LanguageModel, Vocabulary
from tastegrid.llm.mixing import DataMixture, round_robin_weights
from tastegrid.llm.mtree import MTreeIndex, quantise_embedding
from tastegrid.sources import files
from tastegrid.sources.tables import TableFolder

MIX_BUDGET = 1.5
N_NEIGHBOURS = 20
_QUERY_FILTER = "vec_id % 20 = 0"
# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table. Rows are expensive to process, so repartition it if it is too small for one split per core."""
    tables = TableFolder(spark, data_dir)
    n_cores = spark.sparkContext.defaultParallelism
    texts = tables.read(table_name)
    is_small = (
        files.get_folder_size(spark, tables.path(table_name))
        < n_cores * _MIN_SPLIT_BYTES
    )
    return texts.repartition(n_cores) if is_small else texts


def load_default_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the 50,257-token byte-level BPE from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return ByteBpe.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def build_default_codec(docs: DataFrame) -> Codec:
    """Build a codec from the default tokenizer and a lexicon of the frequent words in `docs`."""
    tokenizer = load_default_tokenizer()
    return Codec.compile(
        docs.sparkSession, tokenizer, find_frequent_words(docs, tokenizer)
    )


def build_default_mixture(docs: DataFrame) -> DataMixture:
    """Plan a mixture with round-robin weights 5, 2 and 1, a 150% word budget and at most two copies per document."""
    return DataMixture.plan(
        docs, round_robin_weights(5, 2, 1), [MIX_BUDGET], max_repeats=2
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` from training to measure accuracy."""
    docs = read_texts(spark, data_dir)
    held_out = _in_fold(3, 1)
    predictions = LanguageProfiles.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability and its unigram baseline. A tenth are `held_out` from training."""
    docs = read_texts(spark, data_dir)
    held_out = _in_fold(10, 0)
    vocabulary = Vocabulary.count(docs.filter(~held_out))
    with vocabulary.encoded(docs) as encoded_docs:
        scores = LanguageModel.fit_encoded(
            vocabulary, encoded_docs.filter(~held_out)
        ).score_encoded(encoded_docs)
    train_tokens = lit(vocabulary.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its connected component at Hamming distance <= 3."""
    groups = simhash.near_duplicates(
        read_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line windows from each document, and report the removed spans."""
    return line_dedup.remove_repeated_lines(read_texts(spark, data_dir), window=3)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 inner products for every twentieth embedding, with components floored to multiples of 1/64."""
    embeddings = (
        TableFolder(spark, data_dir)
        .read("embeddings")
        .withColumn("embedding", quantise_embedding("embedding", 64))
    )
    return MTreeIndex.build(embeddings).search(
        embeddings.filter(_QUERY_FILTER), N_NEIGHBOURS
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 inner products for every twentieth embedding, using cross-polytope LSH."""
    embeddings = TableFolder(spark, data_dir).read("embeddings")
    return cross_polytope.approximate_neighbours(
        embeddings, embeddings.filter(_QUERY_FILTER), N_NEIGHBOURS
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    docs = read_texts(spark, data_dir)
    round_tripped = docs.select(
        "doc_id", build_default_codec(docs).round_trip("text").alias("coded")
    ).select("doc_id", "coded.*")
    return round_tripped.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return html_text.extract_main_text(read_texts(spark, data_dir, "pages"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the default mixture samples from each document."""
    return build_default_mixture(read_texts(spark, data_dir)).decisions().drop("budget")

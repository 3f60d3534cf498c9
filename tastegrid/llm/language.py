"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile ranks character n-grams by descending frequency. The out-of-place distance between a text and a language is
the sum of the rank differences of the text's n-grams. An n-gram missing from the profile gets the maximum penalty.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tastegrid.functions.arrow import vector
from tastegrid.functions.sizes import total_bytes_sql
from tastegrid.llm.batches import Batches, map_batches, map_column, concat_ranges
from tastegrid.llm.corpus import sanitize_text
from tastegrid.operators.ordering import top_k_per_group
from tastegrid.session import get_broadcast_threshold
from tastegrid.settings import require
from tastegrid.sources.scratch import checkpoint_with_metrics

UNDETERMINED = "und"

# Three code points fit in one int64, so n-grams are packed exactly rather than hashed.
_CODE_POINT_BITS = 21


def _build_letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _count_ngrams(text: str, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 1-, 2- and 3-grams of the lowercased, space-padded runs of letters, and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    letter_mask = is_letter[code_points]
    unigrams = np.where(letter_mask, code_points, ord(" ")).astype(np.int64)
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    ngrams = [
        unigrams[letter_mask],
        bigrams[letter_mask[:-1] | letter_mask[1:]],
        trigrams[letter_mask[1:-1]],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram profiles stored as a `lang, gram, rank` table with up to `size` rows per language."""

    ranks: pa.Table
    size: int

    @classmethod
    def fit(cls, labelled_docs: DataFrame, size: int = 1000) -> LanguageProfiles:
        """Build profiles from all rows of `text, lang`. Frequency ties go to the shorter, then the smaller, n-gram.

        Rows with a null language or without letters are ignored. Duplicate rows are counted each time.
        """

        def count_batch_ngrams(batches: Batches) -> Batches:
            is_letter = _build_letter_table()
            for batch in filter(len, batches):
                ngrams, counts = zip(
                    *(
                        _count_ngrams(text, is_letter)
                        for text in batch["text"].to_pylist()
                    )
                )
                row_indices = np.repeat(np.arange(len(ngrams)), list(map(len, ngrams)))
                columns = [
                    batch["lang"].take(row_indices),
                    np.concatenate(ngrams),
                    np.concatenate(counts),
                ]
                grouped = pa.table(columns, ["lang", "gram", "n"]).group_by(
                    ["lang", "gram"], use_threads=False
                )
                yield from grouped.aggregate([("n", "sum")]).to_batches()

        texts = labelled_docs.filter("lang IS NOT NULL").select(
            "lang", sanitize_text().alias("text")
        )
        partial_counts = map_batches(
            texts, count_batch_ngrams, "lang string, gram long, n_sum long"
        )
        totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n_sum").alias("n"))
        ranked = top_k_per_group(totals, ["lang"], [desc("n"), "gram"], size).drop("n")
        ranked, metrics = checkpoint_with_metrics(
            ranked, n_bytes=total_bytes_sql(ranked)
        )
        can_broadcast = metrics["n_bytes"] <= get_broadcast_threshold(
            labelled_docs.sparkSession
        )
        require(
            can_broadcast,
            "the language profiles are too large to broadcast; lower their size or raise the limit",
        )
        return cls(ranked.toArrow().sort_by("gram"), size)

    def identify(self, docs: DataFrame, text_grams: int = 300) -> DataFrame:
        """Return `doc_id`, the nearest language `lang_pred` and a `score` from 0 to 1 for each row of `doc_id, text`.

        N-grams are counted over the full text, and the `text_grams` most frequent are compared with the profiles. The
        score is `1 - distance / max_distance`. Ties go to the language name that sorts first, even at a score of 0.
        Null texts and texts without letters get `und` with a score of 0, as do all texts if there are no profiles.
        Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.
        """
        prediction = self._guess(docs.sparkSession, text_grams)
        return docs.select("doc_id", prediction.alias("guess")).select(
            "doc_id", "guess.*"
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.1, text_grams: int = 300
    ) -> DataFrame:
        """Filter to the rows whose score exceeds `min_score`, preserving all columns.

        The default threshold drops texts without letters and texts in a script that no profiled language uses.
        """
        return docs.filter(
            self._guess(docs.sparkSession, text_grams)["score"] > min_score
        )

    def _guess(self, spark: SparkSession, text_grams: int) -> Column:
        require(
            1 <= text_grams <= self.size,
            "text_grams must be from 1 to the size of the profiles",
        )
        profiles_bc = spark.sparkContext.broadcast(self.ranks)
        size = self.size

        def predict_batches(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            is_letter = _build_letter_table()
            languages, lang_indices = np.unique(
                vector(profiles_bc.value, "lang"), return_inverse=True
            )
            profile_ngrams = vector(profiles_bc.value, "gram")
            ranks = vector(profiles_bc.value, "rank")

            def predict_language(text: str) -> tuple[str, float]:
                ngrams, counts = _count_ngrams(text, is_letter)
                if not len(ngrams) or not len(languages):
                    return UNDETERMINED, 0.0
                ngrams = ngrams[np.argsort(-counts, kind="stable")[:text_grams]]
                starts = np.searchsorted(profile_ngrams, ngrams)
                n_matches = (
                    np.searchsorted(profile_ngrams, ngrams, side="right") - starts
                )
                matches = concat_ranges(starts, n_matches)
                rank_distances = np.abs(
                    ranks[matches] - np.arange(1, len(ngrams) + 1).repeat(n_matches)
                )
                similarities = np.bincount(
                    lang_indices[matches], size - rank_distances, len(languages)
                )
                return languages[similarities.argmax()], float(
                    similarities.max() / (size * len(ngrams))
                )

            prediction_type = pa.struct(
                {"lang_pred": pa.string(), "score": pa.float64()}
            )
            for texts in text_batches:
                yield pa.array(
                    [predict_language(text) for text in texts.to_pylist()],
                    prediction_type,
                )

        return map_column(
            spark, sanitize_text(), predict_batches, "lang_pred string, score double"
        )

"""Document scoring by probability under a maximum-entropy language model of the corpus.

Texts are split on ASCII whitespace, with A-Z lowercased, and terminated by an end token. Each distinct training token
is assigned a symbol equal to its frequency rank, and `maxent` predicts each symbol from the preceding ones. One
additional symbol represents out-of-vocabulary (OOV) words.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    desc,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.functions.arrow import entries, find_run_starts, vector
from tastegrid.llm.batches import (
    Batches,
    from_binary_buffers,
    map_batches,
    to_binary_buffers,
)
from tastegrid.llm.class_tree import ClassTree
from tastegrid.llm.corpus import sanitize_text
from tastegrid.llm.maxent import (
    HISTORY_LENGTH,
    START_SYMBOL,
    SYMBOL_DTYPE,
    MaxEnt,
    MaxEntSettings,
    train_weights,
)
from tastegrid.operators.ordering import add_row_numbers
from tastegrid.settings import require
from tastegrid.sources.scratch import shuffles_freed, staged, materialize

# Additive smoothing applied to every token count, including the OOV symbol's.
SMOOTHING = 0.1

# Maximum word size that, together with `n_common`, bounds the broadcast. All other words are looked up with a join.
_MAX_COMMON_BYTES = 64

# Encoding emits one row per document, plus one row per rare word in each batch listing the positions where it occurs.
_PARTIAL_SCHEMA = "row long, doc_id long, draw long, symbols binary, word string, rows array<long>, places array<int>"


def _text_with_end_token() -> Column:
    """Append a trailing space so that splitting produces a final empty word, which serves as the end token."""
    return concat(sanitize_text(), lit(" ")).alias("text")


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split space-terminated texts and return the token dictionary, each token's index in it, and the text offsets."""
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.ascii_lower(texts))
    )
    tokens = token_lists.flatten().dictionary_encode()
    return tokens.dictionary, tokens.indices.to_numpy(), token_lists.offsets.to_numpy()


@dataclass(frozen=True)
class Vocabulary:
    """A `table` of `word, n, symbol` for every token. Only the frequent words in `common` are broadcast.

    Symbol counts are run-length encoded: run `i` has `sizes[i]` symbols, each with a count of `counts[i]`. The last
    run is the OOV symbol.
    """

    table: DataFrame
    common: pa.Table
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def count(cls, docs: DataFrame, n_common: int = 250_000) -> Vocabulary:
        """Count all tokens in `text` and assign symbols. `n_common` affects the lookup strategy, not the results."""

        def count_tokens(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                words, tokens, _ = _tokenize(batch["text"])
                yield pa.record_batch({"word": words, "n": np.bincount(tokens)})

        partial = map_batches(
            docs.select(_text_with_end_token()), count_tokens, "word string, n long"
        )
        with shuffles_freed(docs.sparkSession), staged(
            partial.groupBy("word").agg(F.sum("n").alias("n"))
        ) as totals:
            table, n_distinct, _ = add_row_numbers(
                totals, [desc("n"), "word"], "symbol", start=0
            )
        require(
            n_distinct < START_SYMBOL,
            "the vocabulary is too large for symbols of 32 bits",
        )
        runs = sorted(table.groupBy("n").count().collect(), reverse=True)
        common = table.where(
            (col("symbol") < n_common) & (octet_length("word") <= _MAX_COMMON_BYTES)
        )
        return cls(
            table,
            common.select("word", "symbol").toArrow(),
            *np.array([*runs, (0, 1)]).T,
        )

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ self.sizes)

    @property
    def n_distinct(self) -> int:
        return int(self.sizes.sum()) - 1

    @contextmanager
    def encoded(self, docs: DataFrame) -> Iterator[DataFrame]:
        """Encode `doc_id, text` as `doc_id, draw, symbols`, staged until the context exits. `draw` is a row hash."""

        def fill_rare_symbols(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                data, byte_offsets = to_binary_buffers(batch["symbols"])
                symbols, (row_indices, matches) = data.copy().view(
                    SYMBOL_DTYPE
                ), entries(batch, "found")
                positions, rare_symbols = np.divmod(matches.to_numpy(), 1 << 32)
                symbols[
                    byte_offsets[row_indices] // SYMBOL_DTYPE.itemsize + positions
                ] = rare_symbols
                filled = from_binary_buffers(symbols, byte_offsets).cast(pa.binary())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "draw": batch["draw"],
                        "symbols": filled,
                    }
                )

        with ExitStack() as stack:
            with shuffles_freed(docs.sparkSession), staged(
                self._encode_common(docs)
            ) as partial:
                # Rare words were encoded as OOV. Join with the full vocabulary to resolve the ones it contains.
                rare_matches = (
                    partial.select("word", "rows", "places")
                    .join(self.table, "word")
                    .select(
                        "symbol",
                        inline(arrays_zip("rows", "places")).alias("row", "place"),
                    )
                    .repartition("row")
                    .groupBy("row")
                    .agg(
                        expr(
                            "collect_list(shiftleft(bigint(place), 32) + symbol) AS found"
                        )
                    )
                )
                texts = (
                    partial.where("row IS NOT NULL")
                    .drop("word", "rows", "places")
                    .join(rare_matches, "row", "left")
                )
                texts = map_batches(
                    texts, fill_rare_symbols, "doc_id long, draw long, symbols binary"
                )
                texts = stack.enter_context(staged(texts))
            yield texts

    def _encode_common(self, docs: DataFrame) -> DataFrame:
        common_bc = docs.sparkSession.sparkContext.broadcast(self.common)
        oov_symbol = self.n_distinct
        schema = to_arrow_schema(StructType.fromDDL(_PARTIAL_SCHEMA))

        def build_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
            n_rows = len(next(iter(columns.values())))
            return pa.record_batch(
                [
                    columns.get(field.name, pa.nulls(n_rows, field.type))
                    for field in schema
                ],
                schema,
            )

        def encode(batches: Batches) -> Batches:
            symbol_lookup = np.append(
                vector(common_bc.value, "symbol"), oov_symbol
            ).astype(SYMBOL_DTYPE)
            for batch in filter(len, batches):
                words, tokens, offsets = _tokenize(batch["text"])
                symbols = symbol_lookup[
                    pc.index_in(words, common_bc.value["word"]).fill_null(-1).to_numpy()
                ][tokens]
                padded = np.insert(
                    symbols, offsets[:-1].repeat(HISTORY_LENGTH), START_SYMBOL
                )
                bounds = (
                    offsets + HISTORY_LENGTH * np.arange(len(offsets))
                ) * SYMBOL_DTYPE.itemsize
                texts = from_binary_buffers(padded, bounds).cast(pa.binary())
                yield build_batch(
                    row=batch["row"],
                    doc_id=batch["doc_id"],
                    draw=batch["draw"],
                    symbols=texts,
                )
                rare_positions = np.flatnonzero(symbols == oov_symbol)
                rare_positions = rare_positions[np.argsort(tokens[rare_positions])]
                row_indices = np.searchsorted(offsets, rare_positions, side="right") - 1
                bounds = np.append(
                    find_run_starts(tokens[rare_positions]), len(rare_positions)
                ).astype(np.int32)
                yield build_batch(
                    word=words.take(tokens[rare_positions[bounds[:-1]]]),
                    rows=pa.ListArray.from_arrays(
                        bounds, vector(batch, "row")[row_indices]
                    ),
                    places=pa.ListArray.from_arrays(
                        bounds,
                        (rare_positions - offsets[row_indices] + HISTORY_LENGTH).astype(
                            np.int32
                        ),
                    ),
                )

        row_id = monotonically_increasing_id().alias("row")
        row_hash = xxhash64("doc_id", "text").alias("draw")
        return map_batches(
            docs.select(
                row_id, col("doc_id").cast("long"), row_hash, _text_with_end_token()
            ),
            encode,
            _PARTIAL_SCHEMA,
        )


@dataclass(frozen=True)
class LanguageModel:
    """The full vocabulary, its tree of frequency classes, and the hashed weights of the hierarchical softmax."""

    vocabulary: Vocabulary
    tree: ClassTree
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: MaxEntSettings = MaxEntSettings(),
        n_common: int = 250_000,
    ) -> LanguageModel:
        """Build the vocabulary and train on `doc_id, text`. Null texts count as empty; duplicates count each time."""
        vocabulary = Vocabulary.count(docs, n_common)
        with vocabulary.encoded(docs) as texts:
            return cls.fit_encoded(vocabulary, texts, settings)

    @classmethod
    def fit_encoded(
        cls,
        vocabulary: Vocabulary,
        texts: DataFrame,
        settings: MaxEntSettings = MaxEntSettings(),
    ) -> LanguageModel:
        """Train on the texts that `vocabulary` was built from, already encoded with it."""
        tree = ClassTree(
            vocabulary.counts + SMOOTHING, vocabulary.sizes, settings.width
        )
        return cls(
            vocabulary, tree, train_weights(texts, vocabulary.n_tokens, tree, settings)
        )

    @property
    def n_tokens(self) -> int:
        return self.vocabulary.n_tokens

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id, n_tokens, n_known, base_score, score, perplexity` for each row of `doc_id, text`.

        `score` is the log10 probability of the full, untruncated text, including its end token. `base_score` is the
        smoothed unigram baseline, and `n_known` counts the tokens seen in training. A null or empty text consists of
        only the end token. Null ids and duplicate rows are preserved, other columns are ignored, and empty input
        returns an empty result. A model trained on an empty corpus scores every text 0.
        """
        with self.vocabulary.encoded(docs) as texts:
            return self.score_encoded(texts)

    def score_encoded(self, texts: DataFrame) -> DataFrame:
        """Score texts encoded with the model's vocabulary. The result is materialized, so it outlives the input."""
        counts = self.vocabulary.counts
        run_ends = np.cumsum(self.vocabulary.sizes).astype(SYMBOL_DTYPE)
        base_log_probs = np.log10(
            (counts + SMOOTHING)
            / (self.n_tokens + SMOOTHING * (self.vocabulary.n_distinct + 1))
        )
        tree = self.tree
        weights_bc = texts.sparkSession.sparkContext.broadcast(self.weights)

        def score_batches(batches: Batches) -> Batches:
            model = MaxEnt(tree, weights_bc.value)
            for batch in filter(len, batches):
                data, bounds = to_binary_buffers(batch["symbols"])
                padded = data.view(SYMBOL_DTYPE)
                offsets = bounds // SYMBOL_DTYPE.itemsize - HISTORY_LENGTH * np.arange(
                    len(bounds)
                )
                run_indices = run_ends.searchsorted(
                    padded[padded != START_SYMBOL], side="right"
                )
                starts = offsets[:-1]
                metrics = {
                    "n_tokens": np.diff(offsets),
                    "n_known": np.add.reduceat(
                        (counts > 0)[run_indices], starts, dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(base_log_probs[run_indices], starts),
                    "score": np.add.reduceat(model.log10_probabilities(padded), starts),
                }
                yield pa.record_batch({"doc_id": batch["doc_id"], **metrics})

        scores = map_batches(
            texts,
            score_batches,
            "doc_id long, n_tokens long, n_known long, base_score double, score double",
        )
        return materialize(scores, "scores").withColumn(
            "perplexity", expr("pow(10, -score / n_tokens)")
        )

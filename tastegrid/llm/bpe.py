"""Byte-level BPE encoding and decoding of a corpus, matching the output of the `tokenizers` library.

Frequent words are tokenized once and compiled into a lexicon that every executor memory-maps. All other words are
tokenized on demand, so the lexicon affects performance but never the token ids.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.batches import Batches, map_batches, map_column
from tastegrid.llm.byte_bpe import ByteBpe, WordSplitter
from tastegrid.llm.corpus import top_k_words, sanitize_text
from tastegrid.llm.lexicon import Lexicon, compile_lexicon
from tastegrid.sources import files
from tastegrid.sources.scratch import new_scratch_path, staged

# Together with the number of words, this bounds the lexicon size.
_MAX_WORD_BYTES = 64
# Pre-tokenization and BPE merging use about 30 times the text size in memory.
_MAX_SLICE_BYTES = 2_200_000


def find_frequent_words(
    docs: DataFrame, tokenizer: ByteBpe, n_words: int = 50_000
) -> list[bytes]:
    """Return up to `n_words` of the most frequent words that occur at least twice across the whole `text` column."""

    def count_words(batches: Batches) -> Batches:
        splitter = WordSplitter(tokenizer)
        for texts in _slice_by_bytes(batch["text"] for batch in batches):
            words, counts = splitter.split(texts)[0].value_counts().flatten()
            within_limit = pc.less_equal(pc.binary_length(words), _MAX_WORD_BYTES)
            yield pa.record_batch(
                {"word": words.cast(pa.binary()), "n": counts}
            ).filter(within_limit)

    partial_counts_df = map_batches(
        docs.select(sanitize_text().alias("text")), count_words, "word binary, n long"
    )
    with staged(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
    ) as word_counts_df:
        return top_k_words(word_counts_df, n_words)["word"].to_pylist()


@dataclass(frozen=True)
class Codec:
    """A broadcast tokenizer and a lexicon file distributed to the executors.

    Encoding and decoding are column expressions, so every row, including duplicates, gets its own result, other
    columns are unchanged, and empty input gives empty output.
    """

    spark: SparkSession
    tokenizer: Broadcast
    lexicon_file: str

    @classmethod
    def compile(
        cls, spark: SparkSession, tokenizer: ByteBpe, words: list[bytes]
    ) -> Codec:
        """Write a lexicon of `words` and the special tokens to shared storage and distribute it to the executors."""
        word_token_ids = _group_ids_by_word(
            *tokenizer.merge(pa.array(words, pa.binary())), len(words)
        ).to_pylist()
        entries = dict(zip(words, word_token_ids)) | {
            token: [token_id] for token, token_id in tokenizer.special_ids.items()
        }
        path = new_scratch_path(spark, "lexicon")
        files.write_bytes(spark, path, compile_lexicon(entries))
        spark.sparkContext.addFile(path)
        return cls(
            spark,
            spark.sparkContext.broadcast(vars(tokenizer)),
            posixpath.basename(path),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as token ids (empty if null or empty). Special tokens are recognised, not added."""
        return self._encoded(text, lambda ids, _: ids, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. A null or empty list gives an empty string."""
        tokenizer_bc = self.tokenizer
        return map_column(
            self.spark,
            ids,
            lambda arrays: map(ByteBpe(**tokenizer_bc.value).spell, arrays),
            "string",
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token `ids` and their `decoded` text, computed in one Python worker instead of two."""

        def add_decoded_text(ids: pa.Array, tokenizer: ByteBpe) -> pa.Array:
            return pa.StructArray.from_arrays(
                [ids, tokenizer.spell(ids)], ["ids", "decoded"]
            )

        return self._encoded(text, add_decoded_text, "ids array<int>, decoded string")

    def _encoded(
        self,
        text: Column | str,
        postprocess: Callable[[pa.Array, ByteBpe], pa.Array],
        data_type: str,
    ) -> Column:
        tokenizer_bc = self.tokenizer
        lexicon_file = self.lexicon_file

        def kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = ByteBpe(**tokenizer_bc.value)
            lexicon = Lexicon(SparkFiles.get(lexicon_file))
            splitter = WordSplitter(tokenizer)
            for texts in _slice_by_bytes(arrays):
                yield postprocess(
                    encode_texts(texts, splitter, lexicon, tokenizer), tokenizer
                )

        return map_column(self.spark, sanitize_text(text), kernel, data_type)


def encode_texts(
    texts: pa.Array, splitter: WordSplitter, lexicon: Lexicon, tokenizer: ByteBpe
) -> pa.ListArray:
    """Encode a batch of texts as token ids. Each distinct word is looked up once, with BPE merging on a miss."""
    words, text_offsets = splitter.split(texts)
    words = words.dictionary_encode()
    in_lexicon, word_indices, cached_ids = lexicon.look_up(words.dictionary)
    miss_indices = np.flatnonzero(~in_lexicon)
    miss_positions, merged_ids = tokenizer.merge(words.dictionary.take(miss_indices))
    ids_by_word = _group_ids_by_word(
        np.append(word_indices, miss_indices[miss_positions]),
        np.append(cached_ids, merged_ids),
        len(in_lexicon),
    ).take(words.indices)
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(text_offsets), ids_by_word.values
    )


def _slice_by_bytes(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for texts in filter(len, arrays):
        rows_per_slice = math.ceil(
            len(texts) / math.ceil(texts.nbytes / _MAX_SLICE_BYTES)
        )
        yield from (
            texts.slice(start, rows_per_slice)
            for start in range(0, len(texts), rows_per_slice)
        )


def _group_ids_by_word(
    word_indices: np.ndarray, ids: np.ndarray, n_words: int
) -> pa.ListArray:
    offsets = np.append(0, np.bincount(word_indices, minlength=n_words).cumsum())
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32),
        ids[np.argsort(word_indices, kind="stable")].astype(np.int32),
    )

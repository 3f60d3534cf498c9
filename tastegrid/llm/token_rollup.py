"""Incrementally maintained token totals by source, language and tokenizer version.

Totals are additive, so each batch is applied as signed deltas: +1 for an insert, -1 for a delete, and a delete of
the old row plus an insert of the new one for an update. A commit reads the batch and the totals, never the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, size

from tastegrid.llm.bpe import Codec
from tastegrid.llm.byte_bpe import ByteBpe
from tastegrid.llm.corpus import word_count
from tastegrid.settings import require
from tastegrid.sources.scratch import checkpoint, checkpoint_with_metrics
from tastegrid.sources.tables import VersionedFolder, empty_table

GROUP = ["source", "lang", "tokenizer"]
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)

# Tokenizer version label for whitespace-delimited word counts.
WORD_TOKENIZER = "words"


def count_tokens(docs: DataFrame, *tokenizers: ByteBpe) -> DataFrame:
    """Return `doc_id, source, lang, tokenizer, n_tokens` per input row, for `WORD_TOKENIZER` and each tokenizer.

    Texts are never truncated, and null or empty texts count as 0. Other columns are ignored.
    """
    map_args = [lit(WORD_TOKENIZER), word_count()]
    for tokenizer in tokenizers:
        token_ids = Codec.compile(docs.sparkSession, tokenizer, []).encode("text")
        map_args += [lit(tokenizer.version), size(token_ids).cast("long")]
    counts_df = docs.select(
        "doc_id", "source", "lang", create_map(*map_args).alias("counts")
    )
    return counts_df.select(
        "doc_id", "source", "lang", explode("counts").alias("tokenizer", "n_tokens")
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserting `source, lang, tokenizer, n_tokens` rows. Null counts are treated as 0."""
    return counts.selectExpr(
        *GROUP, "1L AS n_documents", "coalesce(bigint(n_tokens), 0) AS n_tokens"
    )


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleting rows, which must have the same values as when they were inserted."""
    return insert_deltas(counts).withColumns(
        {name: -col(name) for name in ("n_documents", "n_tokens")}
    )


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for updating rows. The count, source, language and tokenizer may all change."""
    return delete_deltas(before).union(insert_deltas(after))


class TokenRollup:
    """Token totals in a versioned folder. Each commit publishes a version with its delta and all applied batch ids.

    An interrupted commit leaves the previous version current. Only one writer per folder is supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, path)

    def totals(self) -> DataFrame:
        """Return one `TOTALS_SCHEMA` row per group with documents. A null source or language is a valid group key."""
        return self._current("totals", TOTALS_SCHEMA)

    def commit(self, batch_id: str | int, deltas: DataFrame) -> bool:
        """Apply a union of `insert_deltas`, `delete_deltas` and `update_deltas`, idempotently per batch id.

        Returns whether the batch was new. Suitable for `foreachBatch`. Rows are not deduplicated. An empty batch is
        recorded without changing the totals. A batch that removes more than a group contains is rejected entirely.
        """
        batches = self._current("batches", "batch_id string")
        batch_id_col = lit(str(batch_id))
        if not batches.filter(col("batch_id") == batch_id_col).isEmpty():
            return False
        net_delta = checkpoint(_aggregate_deltas(deltas))
        totals, metrics = checkpoint_with_metrics(
            _aggregate_deltas(self.totals().unionByName(net_delta)),
            n_overdrawn="count_if(n_documents <= 0 OR n_tokens < 0)",
        )
        require(
            not metrics["n_overdrawn"],
            f"batch {batch_id} removes counts that were never inserted",
        )
        applied_batches = batches.union(
            self._spark.range(1, numPartitions=1).select(batch_id_col)
        )
        self._versions.publish(
            totals=totals, delta=net_delta, batches=applied_batches.coalesce(1)
        )
        return True

    def _current(self, table_name: str, schema: str) -> DataFrame:
        version = self._versions.current()
        return (
            version.read(table_name, schema)
            if version
            else empty_table(self._spark, schema)
        )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    sums = deltas.groupBy(GROUP).agg(
        *(F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
    )
    return sums.filter("n_documents != 0 OR n_tokens != 0")

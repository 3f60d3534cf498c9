"""Weighted sampling of a corpus's sources, using thresholds on a per-document hash.

A source with a target of 1.4 times its size is included once in full, and the documents with the smallest hashes are
repeated to fill the remainder. The threshold comes from histograms of word counts by hash, so documents are never sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tastegrid.functions.sizes import total_bytes_sql
from tastegrid.llm.corpus import word_count
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.ordering import add_row_numbers
from tastegrid.settings import require
from tastegrid.sources.scratch import checkpoint, checkpoint_with_metrics, materialize

# Adds a `weight` column to a DataFrame that has one row per `source` with its `source_size`.
WeightFn = Callable[[DataFrame], DataFrame]

_HASH_BITS = 60
_BUCKET_BITS = 10


def weights_by_source(
    weights: Mapping[str | None, float], default_weight: float = 0
) -> WeightFn:
    """Return a function that assigns weights by source name. The key None matches a null source."""
    require(min([default_weight, *weights.values()]) >= 0, "weights can't be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", coalesce(*cases, lit(float(default_weight)))
        )

    return add_weights


def round_robin_weights(*weights: float) -> WeightFn:
    """Return a function that assigns weights round-robin to the sources in code point order, nulls last."""
    require(
        len(weights) > 0 and min(weights) >= 0,
        "at least one weight is needed, and none can be negative",
    )

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(
            sources, [asc_nulls_last("source")], "turn", start=0
        ).table
        return numbered.withColumn(
            "weight", lit(list(map(float, weights)))[col("turn") % len(weights)]
        ).drop("turn")

    return add_weights


@dataclass(frozen=True)
class DataMixture:
    """Sampling rules, one per source and budget, that determine how many copies of each document are included.

    Mixtures are nested: the sample for one budget is contained in the sample for any larger one. Documents are never
    truncated, so a source misses its target by at most half a document; at exactly half, the document is included.
    Results are deterministic under any partitioning. A null source is treated like any other. Null and empty texts
    have size 0, and a source with no words is not sampled. Rows that share a `doc_id`, or have none and share a text,
    are counted separately but sampled together. Other columns are ignored, and empty input gives empty output.
    """

    sizes: DataFrame
    rules: DataFrame
    rules_bytes: int
    budgets: tuple[float, ...]
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weight_fn: WeightFn,
        budgets: Sequence[float] = (1.0,),
        max_repeats: int = 1,
        seed: int = 0,
    ) -> DataMixture:
        """Plan one mixture of `doc_id, source, text` per budget, given as a multiple of the corpus word count.

        Each budget is split across sources by weight. A source is capped at `max_repeats` times its size, and any
        excess is redistributed to the other sources by weight.
        """
        require(
            len(budgets) > 0 and min(budgets) >= 0,
            "at least one budget is needed, and none can be negative",
        )
        require(max_repeats >= 1, "max_repeats must be at least 1")
        budgets = tuple(sorted(set(map(float, budgets))))
        sizes = materialize(
            docs.select("doc_id", "source", *_draw(seed), word_count().alias("size")),
            "sizes",
        )
        sources = checkpoint(
            weight_fn(
                sizes.groupBy("source_key", "source").agg(
                    F.sum("size").alias("source_size")
                )
            )
        )
        targets = reduce(
            DataFrame.union,
            (_targets(sources, budget, max_repeats) for budget in budgets),
        )
        rules = _find_hash_thresholds(sizes, targets)
        rules, metrics = checkpoint_with_metrics(rules, n_bytes=total_bytes_sql(rules))
        return cls(sizes, rules, metrics["n_bytes"], budgets, seed)

    def decisions(self) -> DataFrame:
        """Return the `copies` and words `taken` per document and `budget`, with the source's size and target."""
        joined = join_lookup(
            self.sizes, self.rules, ["source_key"], self.rules_bytes
        ).withColumn("copies", _copy_count())
        return joined.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
            "budget",
        )

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Sample the planned documents for `budget`, returning one row per copy with all input columns."""
        require(budget in self.budgets, f"the planned budgets are {self.budgets}")
        keyed_docs = docs.select(struct("*").alias("document"), *_draw(self.seed))
        joined = join_lookup(
            keyed_docs,
            self.rules.filter(col("budget") == budget),
            ["source_key"],
            self.rules_bytes,
        )
        return joined.select(
            "document", explode(array_repeat(lit(0), _copy_count()))
        ).select("document.*")


def _draw(seed: int) -> list[Column]:
    """Return columns for a non-null source join key and the document's sampling hash."""
    doc_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    return [
        expr("coalesce('+' || source, '') AS source_key"),
        shiftrightunsigned(xxhash64(lit(seed), doc_key), 64 - _HASH_BITS).alias("draw"),
    ]


def _copy_count() -> Column:
    return expr("passes + int(draw < threshold)")


def _targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Compute each source's `target`, split into full `passes` and a remainder in words (`rest`).

    Uses water-filling: the words per unit of weight increase until no additional source reaches its capacity.
    """
    weight = col("weight")
    capacity = col("source_size") * max_repeats
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = capacity <= weight * words_per_weight
        totals = sources.agg(
            count_if(is_capped).alias("n_full"),
            (
                budget * F.sum("source_size")
                - F.sum(when(is_capped, capacity).otherwise(0))
            ).alias("unspent"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            break
        words_per_weight = max(words_per_weight, totals.unspent / totals.open_weight)
        n_capped = totals.n_full
    target = least(capacity.cast("double"), weight * words_per_weight)
    return (
        sources.select(
            "source_key",
            "source_size",
            lit(budget).alias("budget"),
            target.alias("target"),
        )
        .withColumn("passes", expr("int(coalesce(try_divide(target, source_size), 0))"))
        .withColumn("rest", expr("target - passes * source_size"))
    )


def _find_hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace each target's `rest` with the hash `threshold` below which the total word count is closest to it.

    Each iteration refines only the bucket, identified by its hash `prefix`, where the running total reaches `rest`. A
    search ends when that bucket holds a single hash, which takes about four iterations for a billion documents.
    """
    rule_columns = targets.drop("rest").columns
    searches = targets.selectExpr(
        *rule_columns, "rest", "0L AS prefix", "if(rest > 0, NULL, 0L) AS threshold"
    )
    join_keys = ["source_key", "prefix"]
    shift = _HASH_BITS
    finished = []
    while True:
        searches, metrics = checkpoint_with_metrics(
            searches, n_done="count(threshold)", n_bytes=total_bytes_sql(searches)
        )
        finished.append(
            searches.filter("threshold IS NOT NULL").select(*rule_columns, "threshold")
        )
        if metrics["n_done"] == metrics["n_rows"]:
            return reduce(DataFrame.union, finished)
        searches = searches.filter("threshold IS NULL")
        prefixed = sizes.filter("size > 0").withColumn(
            "prefix", shiftright("draw", shift)
        )
        shift -= _BUCKET_BITS
        histogram = (
            join_lookup(
                prefixed,
                searches.select(join_keys),
                join_keys,
                metrics["n_bytes"],
                "left_semi",
            )
            .groupBy(*join_keys, shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
            .withColumn(
                "before",
                F.sum("words").over(Window.partitionBy(join_keys).orderBy("bucket"))
                - col("words"),
            )
        )
        searches = (
            join_lookup(histogram, searches, join_keys, metrics["n_bytes"])
            .filter("before < rest AND rest <= before + words")
            .selectExpr(
                *rule_columns,
                "rest - before AS rest",
                "bucket AS prefix",
                "if(lowest = highest, lowest + int(2 * (rest - before) >= words), NULL) AS threshold",
            )
        )

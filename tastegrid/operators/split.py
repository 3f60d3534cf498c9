"""Deterministic holdout splits, based on a hash of user, item and seed and independent of row order."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lit, substring, unhex

from tastegrid.functions.draws import pair_hash
from tastegrid.functions.scores import is_positive
from tastegrid.functions.sizes import NARROW_ROW_BYTES
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.labels import cross_join_labels
from tastegrid.operators.ordering import top_k_per_group
from tastegrid.operators.pairs import PAIR_KEYS, aggregate_pair_totals
from tastegrid.session import get_rows_per_task
from tastegrid.settings import SplitSettings, require
from tastegrid.sources.scratch import checkpoint, checkpoint_with_metrics

RATING_COLUMNS = [*PAIR_KEYS, "rating"]


class Split(NamedTuple):
    train: DataFrame
    val: DataFrame
    test: DataFrame


def _holdout_order() -> list[Column]:
    return [asc("digest"), asc("item_id"), desc("rating")]


def positives(ratings: DataFrame, settings: SplitSettings) -> DataFrame:
    return ratings.filter(is_positive(settings.positive_threshold)).select(
        RATING_COLUMNS
    )


def eligible_users(
    ratings: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return `user_id, n_positive` for users with at least `min_positive` positive rows, including duplicates."""
    counts = (
        positives(ratings, settings)
        .groupBy("user_id")
        .agg(expr("count(*) AS n_positive"))
    )
    return counts.filter(col("n_positive") >= settings.min_positive)


def filter_eligible_positives(
    ratings: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return the holdout candidates: the positive rows of eligible users, each with its user's `n_positive`."""
    users, stats = checkpoint_with_metrics(eligible_users(ratings, settings))
    counts = users.withColumnRenamed("n_positive", "n_rows")
    n_bytes = stats["n_rows"] * NARROW_ROW_BYTES
    return join_lookup(
        positives(ratings, settings), users, ["user_id"], n_bytes, key_counts=counts
    )


def assign_holdout_positions(
    ratings: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Number each eligible user's positive ratings in holdout order.

    Duplicates collapse into one row that covers `n_rows` positions starting at `position`. A hot user's rows are
    bucketed by the first three digits of their hash, numbered per bucket and offset by the preceding buckets.
    """
    is_hot = f"n_positive > {get_rows_per_task(ratings.sparkSession)}"
    deduped_df = (
        filter_eligible_positives(ratings, settings)
        .groupBy(*RATING_COLUMNS, "n_positive")
        .agg(expr("count(*) AS n_rows"))
        .withColumn("digest", pair_hash(lit(str(settings.seed))))
        .withColumn("slice", expr(f"if({is_hot}, left(digest, 3), '')"))
    )

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("n_rows").over(window) - col("n_rows")

    buckets = (
        deduped_df.filter(is_hot)
        .groupBy("user_id", "slice")
        .agg(expr("sum(n_rows) AS n_rows"))
    )
    offsets = buckets.withColumn(
        "shift", count_preceding(Window.partitionBy("user_id").orderBy("slice"))
    ).drop("n_rows")
    return (
        deduped_df.withColumn(
            "in_slice",
            count_preceding(
                Window.partitionBy("user_id", "slice").orderBy(*_holdout_order())
            ),
        )
        .join(offsets, ["user_id", "slice"], "left")
        .selectExpr(
            *RATING_COLUMNS, "coalesce(shift, 0) + in_slice + 1 AS position", "n_rows"
        )
    )


def _select_holdout_rows(
    ratings: DataFrame, settings: SplitSettings, seeds: Sequence[str | int]
) -> DataFrame:
    """Return the test and val rows for each seed, as `seed, position, split` plus the rating columns."""
    holdout_size = settings.holdout_size
    seeded_df = cross_join_labels(positives(ratings, settings), {"seed": seeds})
    hashed_df = seeded_df.withColumn("digest", unhex(pair_hash(col("seed"))))
    return (
        top_k_per_group(
            hashed_df,
            ["user_id", "seed"],
            _holdout_order(),
            2 * holdout_size,
            "position",
        )
        .join(eligible_users(ratings, settings), "user_id")
        .selectExpr(
            "seed",
            "position",
            f"if(position <= {holdout_size}, 'test', 'val') AS split",
            *RATING_COLUMNS,
        )
    )


def split_ratings(
    ratings: DataFrame, settings: SplitSettings = SplitSettings()
) -> Split:
    """Split the ratings of eligible users into train, val and test. Other users are dropped.

    A user's first `holdout_size` positive rows in hash order go to test, and the next `holdout_size` to val. Train
    is all their rows, positive or not, whose pair is in neither. Duplicates of a row can end up in both holdouts.
    """
    holdout = _select_holdout_rows(ratings, settings, [str(settings.seed)]).drop("seed")
    holdout, stats = checkpoint_with_metrics(
        holdout, n_bytes=f"count_if(position = 1) * {NARROW_ROW_BYTES} + count(*) * 8"
    )
    # Every eligible user has a holdout row, so one join serves both to select the users and to exclude holdout pairs.
    holdout_items = holdout.groupBy("user_id").agg(
        expr("collect_set(item_id) AS held_items")
    )
    train = join_lookup(ratings, holdout_items, ["user_id"], stats["n_bytes"])
    return Split(
        train.filter("NOT array_contains(held_items, item_id)").select(RATING_COLUMNS),
        holdout.filter("split = 'val'").select(RATING_COLUMNS),
        holdout.filter("split = 'test'").select(RATING_COLUMNS),
    )


def split_ratings_by_seed(
    ratings: DataFrame, settings: SplitSettings, seeds: Sequence[str | int]
) -> Split:
    """Compute the `split_ratings` splits for several seeds, labelled by `seed`, with one shuffle of the ratings.

    Train has one row per seed and pair, with the pair's `n_ratings` and `rating_sum`.
    """
    holdout, stats = checkpoint_with_metrics(
        _select_holdout_rows(ratings, settings, seeds), n_lists="count_if(position = 1)"
    )
    users = holdout.filter((col("seed") == seeds[0]) & (col("position") == 1)).select(
        "user_id"
    )
    eligible_df = join_lookup(
        ratings,
        users,
        ["user_id"],
        stats["n_lists"] // len(seeds) * NARROW_ROW_BYTES,
        "left_semi",
    )
    holdout_seeds = holdout.groupBy(PAIR_KEYS).agg(
        expr("collect_set(seed) AS held_under")
    )
    pairs = checkpoint(
        aggregate_pair_totals(eligible_df).join(holdout_seeds, PAIR_KEYS, "left")
    )
    return Split(
        cross_join_labels(pairs, {"seed": seeds})
        .filter("array_contains(held_under, seed) IS NOT TRUE")
        .drop("held_under"),
        holdout.filter("split = 'val'").select("seed", *RATING_COLUMNS),
        holdout.filter("split = 'test'").select("seed", *RATING_COLUMNS),
    )


def hold_out_pairs(
    ratings: DataFrame, sixteenths: int = 2, seed: str = "42"
) -> tuple[DataFrame, DataFrame]:
    """Return the train and holdout rows, holding out a fraction of all user-item pairs regardless of rating.

    A pair is held out if the last hex digit of its hash is below `sixteenths`. Unlike the ranking holdouts,
    this one includes low ratings, which are needed to evaluate rating prediction.
    """
    require(0 < sixteenths < 16, "sixteenths must lie between 1 and 15")
    is_holdout = substring(pair_hash(lit(seed)), -1, 1) < f"{sixteenths:x}"
    return ratings.filter(~is_holdout), ratings.filter(is_holdout)

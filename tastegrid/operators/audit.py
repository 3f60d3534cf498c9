"""Data quality checks for a train/val/test split, returned as DataFrames that callers can assert on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from tastegrid.functions.sizes import NARROW_ROW_BYTES, total_bytes_sql
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.labels import build_label_table, union_all, union_with_label
from tastegrid.operators.pairs import PAIR_KEYS, distinct_pairs
from tastegrid.operators.split import Split, positives
from tastegrid.settings import SplitSettings
from tastegrid.sources.scratch import checkpoint_with_metrics


def _count_rows_per_pair(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each user-item pair, with one `<name>_rows` column per table."""
    labelled = union_with_label(
        "source", {name: df.select(PAIR_KEYS) for name, df in tables.items()}
    )
    return labelled.groupBy(PAIR_KEYS).agg(
        *(expr(f"count_if(source = '{name}') AS {name}_rows") for name in tables)
    )


def _union_stages(
    ratings: DataFrame, split: Split, settings: SplitSettings
) -> DataFrame:
    return union_with_label(
        "stage", {"positives": positives(ratings, settings), **split._asdict()}
    )


def _aggregate_by_stage(
    per_user: DataFrame, settings: SplitSettings, *sum_columns: str
) -> DataFrame:
    """Aggregate `stage, user_id, n_rows` and `sum_columns` by stage. Positives are counted for eligible users only."""
    eligible = per_user.filter(
        f"stage != 'positives' OR n_rows >= {settings.min_positive}"
    )
    return (
        union_all(
            [
                eligible,
                build_label_table(
                    per_user.sparkSession, {"stage": ["positives", *Split._fields]}
                ),
            ]
        )
        .groupBy("stage")
        .agg(
            expr("coalesce(sum(n_rows), 0) AS n_rows"),
            expr("count(user_id) AS n_users"),
            expr("min(n_rows) AS min_rows"),
            expr("max(n_rows) AS max_rows"),
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_columns),
        )
    )


def compute_stage_sizes(
    ratings: DataFrame, split: Split, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return row and user counts and the min and max rows per user, for eligible users' positives and each split."""
    counts = (
        _union_stages(ratings, split, settings)
        .groupBy("stage", "user_id")
        .agg(expr("count(*) AS n_rows"))
    )
    return _aggregate_by_stage(counts, settings)


def audit_split(
    ratings: DataFrame, split: Split, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return the `compute_stage_sizes` columns plus the number of distinct pairs each stage shares with each holdout.

    Only a user's few held-out items are grouped by item id. All other rows are pre-aggregated before the shuffle.
    """
    holdouts = {"test": split.test, "val": split.val}
    item_set_exprs = (
        expr(f"collect_set(item_id) FILTER (WHERE stage = '{name}') AS {name}_items")
        for name in holdouts
    )
    holdout_items = (
        union_with_label("stage", holdouts).groupBy("user_id").agg(*item_set_exprs)
    )
    holdout_items, metrics = checkpoint_with_metrics(
        holdout_items, n_bytes=total_bytes_sql(holdout_items)
    )
    per_user = (
        join_lookup(
            _union_stages(ratings, split, settings).drop("rating"),
            holdout_items,
            ["user_id"],
            metrics["n_bytes"],
            "left",
        )
        .withColumns(
            {
                f"in_{name}": expr(f"array_contains({name}_items, item_id)")
                for name in holdouts
            }
        )
        .groupBy(
            "stage",
            "user_id",
            "in_test",
            "in_val",
            expr("if(in_test OR in_val, item_id, NULL) AS held_id"),
        )
        .count()
        .groupBy("stage", "user_id")
        .agg(
            expr("sum(count) AS n_rows"),
            *(count_if(f"in_{name}").alias(f"pairs_in_{name}") for name in holdouts),
        )
    )
    return _aggregate_by_stage(per_user, settings, "pairs_in_test", "pairs_in_val")


def find_leaked_pairs(split: Split) -> DataFrame:
    """Return the user-item pairs that occur in more than one split, with their row count in each."""
    return _count_rows_per_pair(split._asdict()).filter(
        "sign(train_rows) + sign(val_rows) + sign(test_rows) > 1"
    )


def count_leaks(leaks: DataFrame) -> DataFrame:
    """Summarise the output of `find_leaked_pairs` as one row with the number of pairs shared by any two splits."""
    return leaks.selectExpr(
        "count_if(train_rows > 0 AND val_rows > 0) AS train_val",
        "count_if(train_rows > 0 AND test_rows > 0) AS train_test",
        "count_if(val_rows > 0 AND test_rows > 0) AS val_test",
    )


def flag_known_ids(df: DataFrame, train: DataFrame, side: str) -> DataFrame:
    """Add `known_user` or `known_item`, depending on `side`: true if the id occurs in `train`, otherwise null."""
    known_ids, metrics = checkpoint_with_metrics(
        train.selectExpr(f"{side}_id", f"true AS known_{side}").distinct()
    )
    return join_lookup(
        df, known_ids, [f"{side}_id"], metrics["n_rows"] * NARROW_ROW_BYTES, "left"
    )


def compute_holdout_overlap(split: Split) -> DataFrame:
    """Count each holdout's users, items and pairs, and how many of them involve only ids seen in train."""
    holdouts = {"val": split.val, "test": split.test}
    pairs = distinct_pairs(union_with_label("split", holdouts), "split")
    flagged = flag_known_ids(
        flag_known_ids(pairs, split.train, "item"), split.train, "user"
    )
    return (
        union_all(
            [flagged, build_label_table(pairs.sparkSession, {"split": list(holdouts)})]
        )
        .groupBy("split")
        .agg(
            expr("count(DISTINCT user_id) AS n_users"),
            expr("count(DISTINCT user_id) FILTER (WHERE known_user) AS known_users"),
            expr("count(DISTINCT item_id) AS n_items"),
            expr("count(DISTINCT item_id) FILTER (WHERE known_item) AS known_items"),
            expr("count(user_id) AS n_pairs"),
            expr("count_if(known_user AND known_item) AS known_pairs"),
        )
    )


def find_inconsistent_users(ratings: DataFrame, split_rows: DataFrame) -> DataFrame:
    """Return the users whose rows in a split's three tables can't have been derived from `ratings`.

    A split keeps every pair of an eligible user with its highest rating, but may drop duplicates of a held-out pair.
    """
    return (
        union_with_label("origin", {"ratings": ratings, "split": split_rows})
        .groupBy(PAIR_KEYS)
        .agg(
            expr("max(rating) FILTER (WHERE origin = 'ratings') AS given"),
            expr("max(rating) FILTER (WHERE origin = 'split') AS kept"),
        )
        .groupBy("user_id")
        .agg(
            expr("count(kept) > 0 AND bool_or(given IS DISTINCT FROM kept) AS differs")
        )
        .filter("differs")
        .select("user_id")
    )


def diff_holdouts(old: Split, new: Split) -> DataFrame:
    """Return the pairs that were `added` to or `removed` from val or test between two splits."""
    versions = {
        name: union_with_label("split", {"val": split.val, "test": split.test})
        for name, split in {"old": old, "new": new}.items()
    }
    return (
        union_with_label("version", versions)
        .groupBy("split", *PAIR_KEYS)
        .agg(
            expr("bool_or(version = 'old') AS in_old"),
            expr("bool_or(version = 'new') AS in_new"),
        )
        .filter("in_old != in_new")
        .selectExpr("split", *PAIR_KEYS, "if(in_new, 'added', 'removed') AS change")
    )

"""Queries that create, audit and refresh train/validation/test splits."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators import audit, split
from tastegrid.operators.labels import union_with_label
from tastegrid.operators.pairs import collect_item_sets
from tastegrid.plans import split as split_jobs
from tastegrid.plans.merge_feed import merge_feed
from tastegrid.plans.report import report
from tastegrid.queries.inputs import table, table_path, load_ground_truth
from tastegrid.sources.scratch import checkpoint, new_scratch_path


def eligible_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with enough positive ratings to be included in the split."""
    return split.eligible_users(table(spark, data_dir, "ratings"))


def eligible_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive ratings of eligible users, from which the holdouts are sampled."""
    return split.filter_eligible_positives(table(spark, data_dir, "ratings")).drop(
        "n_positive"
    )


def hash_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each eligible user's positive ratings by hash, showing which rows any holdout size would select."""
    return split.assign_holdout_positions(table(spark, data_dir, "ratings"))


def holdout_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test split."""
    return split.split_ratings(table(spark, data_dir, "ratings")).test


def holdout_val(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation split."""
    return split.split_ratings(table(spark, data_dir, "ratings")).val


def train_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split."""
    return split.split_ratings(table(spark, data_dir, "ratings")).train


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the split job and return the union of its three output tables, labeled by split."""
    result = split_jobs.split_dataset(
        spark, table_path(spark, data_dir, "ratings"), new_scratch_path(spark, "split")
    )
    return union_with_label("split", result.split._asdict())


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the split's row counts, rows per user, and user-item pair overlap with the holdouts."""
    ratings = table(spark, data_dir, "ratings")
    return audit.audit_split(ratings, split.split_ratings(ratings))


def per_user_count_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum rows per user for the eligible positives and each split."""
    ratings = table(spark, data_dir, "ratings")
    return audit.compute_stage_sizes(ratings, split.split_ratings(ratings)).select(
        "stage", "min_rows", "max_rows"
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the eligible user count and the row count of each split."""
    ratings = table(spark, data_dir, "ratings")
    tables = {"eligible_users": split.eligible_users(ratings)}
    tables |= {
        f"{name}_rows": df
        for name, df in split.split_ratings(ratings)._asdict().items()
    }
    return union_with_label("source", tables).selectExpr(
        *(f"count_if(source = '{name}') AS {name}" for name in tables)
    )


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-item pairs that leak across the stored splits, and report the count for each pair of splits."""
    leaked_pairs = checkpoint(
        audit.find_leaked_pairs(split_jobs.read_split(spark, data_dir))
    )
    report("shared pairs", audit.count_leaks(leaked_pairs))
    return leaked_pairs


def user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each stored holdout's users and items also appear in the training split."""
    return audit.compute_holdout_overlap(split_jobs.read_split(spark, data_dir))


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's rated items from the training split, which filtered recommenders exclude."""
    return collect_item_sets(table(spark, data_dir, "train_ratings")).selectExpr(
        "*", "bigint(size(item_ids)) AS n_items"
    )


def truth_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's ground-truth items for each holdout."""
    return collect_item_sets(
        load_ground_truth(spark, data_dir, "val", "test").rows, "split"
    )


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes from the rating event feed into a stored copy of the ratings."""
    events = table(spark, data_dir, "rating_events")
    ratings = table(spark, data_dir, "ratings")
    return merge_feed(events, new_scratch_path(spark, "ratings"), initial=ratings)


def refresh_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a split, refresh it from the rating event feed, and return the holdout pairs that were added or removed."""
    ratings = table(spark, data_dir, "ratings")
    split_dir = new_scratch_path(spark, "split")
    split_jobs.write_split(split.split_ratings(ratings), split_dir)
    return split_jobs.refresh_split(
        ratings, table(spark, data_dir, "rating_events"), split_dir
    )

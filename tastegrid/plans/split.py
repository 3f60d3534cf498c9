"""Write a train/val/test split and refresh it incrementally."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tastegrid.functions.sizes import NARROW_ROW_BYTES
from tastegrid.operators.audit import (
    diff_holdouts,
    audit_split,
    find_inconsistent_users,
)
from tastegrid.operators.feed import (
    apply_changes,
    drop_incomplete_events,
    get_latest_per_pair,
)
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.labels import union_all
from tastegrid.operators.pairs import PAIR_KEYS, distinct_users
from tastegrid.operators.split import Split, split_ratings
from tastegrid.plans.report import report
from tastegrid.settings import SplitSettings, require
from tastegrid.sources import files
from tastegrid.sources.scratch import checkpoint_with_metrics
from tastegrid.sources.tables import TableFolder, VersionedFolder, read_ratings

SPLIT_TABLES = [f"{name}_ratings" for name in Split._fields]

# The three tables can't be overwritten atomically, so a status file records whether the write completed. Once it has,
# the file holds a unique split id, under which the refreshed versions of that split are stored.
_STATUS, _WRITING = "_STATUS", "writing"


class WrittenSplit(NamedTuple):
    split: Split
    audit: list[Row]


def _get_refresh_versions(spark: SparkSession, split_dir: str) -> VersionedFolder:
    status_path = f"{split_dir}/{_STATUS}"
    split_id = (
        files.read_text(spark, status_path)
        if files.exists(spark, status_path)
        else "given"
    )
    if split_id in (_WRITING, ""):
        raise RuntimeError(
            f"the split in {split_dir} was not written to the end; run the split job again"
        )
    return VersionedFolder(spark, f"{split_dir}/refreshed-{split_id}")


def open_split(spark: SparkSession, split_dir: str) -> TableFolder:
    """Return the folder of a split, or of its latest refresh. Raise if the split was only partially written."""
    return _get_refresh_versions(spark, split_dir).current() or TableFolder(
        spark, split_dir
    )


def read_split(spark: SparkSession, split_dir: str) -> Split:
    return Split(*map(open_split(spark, split_dir).read, SPLIT_TABLES))


def write_split(split: Split, split_dir: str) -> Split:
    spark = split.train.sparkSession
    files.write_text(spark, f"{split_dir}/{_STATUS}", _WRITING)
    written = Split(
        *TableFolder(spark, split_dir).write_all(**dict(zip(SPLIT_TABLES, split)))
    )
    files.write_text(spark, f"{split_dir}/{_STATUS}", uuid.uuid4().hex)
    return written


def split_dataset(
    spark: SparkSession,
    ratings_path: str,
    out_dir: str,
    settings: SplitSettings = SplitSettings(),
) -> WrittenSplit:
    """Write `train_ratings`, `val_ratings` and `test_ratings`, and log an audit of the written tables."""
    ratings = read_ratings(spark, ratings_path)
    written = write_split(split_ratings(ratings, settings), out_dir)
    return WrittenSplit(
        written, report("split", audit_split(ratings, written, settings))
    )


def refresh_split(
    ratings: DataFrame,
    events: DataFrame,
    split_dir: str,
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Apply a change feed to the stored split of `ratings`, and return the holdout pairs that were added or removed.

    Users are split independently, so only those with events are re-split; all other rows are carried over. The result
    is published as a new version, which `read_split` returns; an interrupted run leaves the previous version current.
    Each version stores the latest event per user-item pair, so feeds can be replayed or arrive out of order, and
    `ratings` can be the original table or one with these feeds merged in. If `ratings` and the split disagree on an
    affected user's pair that has no event, the refresh fails before writing, since that user's rows would be lost.
    `settings` must match those used to create the split.
    """
    spark = ratings.sparkSession
    old_split = read_split(spark, split_dir)
    versions = _get_refresh_versions(spark, split_dir)
    events = drop_incomplete_events(events)
    affected_users, user_stats = checkpoint_with_metrics(distinct_users(events))
    if current := versions.current():
        events = union_all([events, current.read("latest_events")])
    latest_events, event_stats = checkpoint_with_metrics(get_latest_per_pair(events))

    def join_affected_users(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return join_lookup(
            df,
            affected_users,
            ["user_id"],
            user_stats["n_rows"] * NARROW_ROW_BYTES,
            how,
        )

    def filter_unchanged_pairs(df: DataFrame) -> DataFrame:
        n_bytes = event_stats["n_rows"] * NARROW_ROW_BYTES
        return join_lookup(
            join_affected_users(df),
            latest_events.select(PAIR_KEYS),
            PAIR_KEYS,
            n_bytes,
            "left_anti",
        )

    n_inconsistent = find_inconsistent_users(
        filter_unchanged_pairs(ratings), filter_unchanged_pairs(union_all(old_split))
    ).count()
    require(
        not n_inconsistent,
        f"the split in {split_dir} was made from other ratings: {n_inconsistent} users differ",
    )
    new_split = split_ratings(
        apply_changes(
            join_affected_users(ratings),
            join_affected_users(latest_events),
            event_stats["n_rows"],
        ),
        settings,
    )
    merged_tables = [
        join_affected_users(old_df, "left_anti").unionByName(new_df)
        for old_df, new_df in zip(old_split, new_split)
    ]
    versions.publish(
        **dict(zip(SPLIT_TABLES, merged_tables)), latest_events=latest_events
    )
    return diff_holdouts(Split(*map(join_affected_users, old_split)), new_split)

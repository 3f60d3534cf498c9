"""Merge change feeds of rating inserts, updates and deletes into a stored ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastegrid.operators.feed import (
    apply_changes,
    drop_incomplete_events,
    get_latest_per_pair,
)
from tastegrid.operators.labels import union_all
from tastegrid.operators.split import RATING_COLUMNS
from tastegrid.settings import require
from tastegrid.sources.scratch import checkpoint_with_metrics
from tastegrid.sources.tables import RATINGS_SCHEMA, VersionedFolder

_MERGED_SCHEMA = f"{RATINGS_SCHEMA}, event_id long"


def merge_feed(
    events: DataFrame, table_dir: str, initial: DataFrame | None = None
) -> DataFrame:
    """Merge a change feed into the ratings under `table_dir` and return `user_id, item_id, rating, event_id`.

    The first merge starts from the `initial` ratings, which must predate all events. Each published version also
    stores the latest event per user-item pair, so feeds can be replayed or arrive out of order, and a stale rating
    cannot undo a later delete. If the job is interrupted, the previous version remains current.
    """
    versions = VersionedFolder(events.sparkSession, table_dir)
    events = drop_incomplete_events(events)
    current = versions.current()
    require(
        current is not None or initial is not None,
        f"{table_dir} holds no ratings yet; pass the initial ones",
    )
    if current is not None:
        initial = current.read("ratings")
        events = union_all([events, current.read("latest_events")])
    latest_events, event_stats = checkpoint_with_metrics(get_latest_per_pair(events))
    merged = apply_changes(
        initial.select(RATING_COLUMNS), latest_events, event_stats["n_rows"]
    )
    return versions.publish(ratings=merged, latest_events=latest_events).read(
        "ratings", _MERGED_SCHEMA
    )

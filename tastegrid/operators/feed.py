"""Change feed of rating inserts, updates and deletes. A rating of 0 or less deletes the user-item pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.functions.sizes import NARROW_ROW_BYTES
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.labels import union_all
from tastegrid.operators.pairs import PAIR_KEYS


def drop_incomplete_events(events: DataFrame) -> DataFrame:
    """Drop events with a null in any column. Such events are ignored throughout the pipeline."""
    return events.dropna()


def get_latest_per_pair(events: DataFrame) -> DataFrame:
    """Return `rated_at, event_id, rating` from the latest event for each user-item pair, including deletes.

    This is a plain max aggregation, so duplicate and out-of-order events don't affect the result. Supports streaming
    DataFrames.
    """
    latest = events.groupBy(PAIR_KEYS).agg(
        expr("max(struct(rated_at, event_id, rating)) AS latest")
    )
    return latest.select(*PAIR_KEYS, "latest.*")


def apply_changes(ratings: DataFrame, latest: DataFrame, n_changes: int) -> DataFrame:
    """Apply the `n_changes` upserts and deletes in `latest`, replacing all existing rows of each affected pair.

    Upserted rows carry the `event_id` that set them.
    """
    unchanged = join_lookup(
        ratings,
        latest.select(PAIR_KEYS),
        PAIR_KEYS,
        n_changes * NARROW_ROW_BYTES,
        "left_anti",
    )
    return union_all(
        [
            unchanged,
            latest.filter("rating > 0").select(*PAIR_KEYS, "rating", "event_id"),
        ]
    )

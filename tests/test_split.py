from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.operators.audit import count_leaks, find_leaked_pairs, audit_split
from tastegrid.operators.split import Split, split_ratings
from tastegrid.plans.merge_feed import merge_feed
from tastegrid.plans.split import read_split, refresh_split, split_dataset, write_split
from tastegrid.queries.inputs import table
from tastegrid.queries.splitting_sql import UPSERT_RATINGS
from tastegrid.settings import SplitSettings
from tastegrid.sources import files
from tastegrid.sources.tables import RATING_EVENTS_SCHEMA, read_ratings
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    rows_of,
    run_duckdb_sql,
    write_tables,
)

RATINGS = [*((1, item, 9.0) for item in range(101, 107)), (1, 107, 3.0), (2, 101, 9.0)]
SPLIT_SETTINGS = SplitSettings(min_positive=5, holdout_size=2)


def get_item_ids_by_split(split: Split) -> list[list[int]]:
    return [[item for _, item, _ in rows_of(df)] for df in split]


def test_holdouts_are_assigned_in_hash_order(spark):
    assert get_item_ids_by_split(
        split_ratings(create_df(spark, RATINGS), SPLIT_SETTINGS)
    ) == [[101, 102, 107], [103, 105], [104, 106]]


def test_duplicate_row_can_leak_between_val_and_test(spark):
    split = split_ratings(create_df(spark, [*RATINGS, (1, 104, 9.0)]), SPLIT_SETTINGS)
    assert get_item_ids_by_split(split) == [
        [101, 102, 105, 107],
        [103, 104],
        [104, 106],
    ]
    assert count_leaks(find_leaked_pairs(split)).first().asDict() == {
        "train_val": 0,
        "train_test": 0,
        "val_test": 1,
    }


def test_fills_test_set_first_when_positives_are_insufficient(spark):
    split = split_ratings(
        create_df(spark, RATINGS), SplitSettings(min_positive=2, holdout_size=5)
    )
    assert get_item_ids_by_split(split) == [[107], [101], [102, 103, 104, 105, 106]]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(st.integers(-2, 2), st.integers(0, 25)),
        st.sampled_from([2.0, 8.0, 9.5]),
        min_size=40,
    ),
    st.text(max_size=3),
)
def test_unique_pairs_are_split_without_loss_or_overlap(spark, ratings, seed):
    rows = [(*pair, rating) for pair, rating in ratings.items()]
    positive_counts = Counter(user for user, _, rating in rows if rating >= 8)
    eligible_users = {user for user, count in positive_counts.items() if count >= 4}
    train, val, test = map(
        rows_of, split_ratings(create_df(spark, rows), SplitSettings(8.0, 4, 2, seed))
    )
    assert sorted(train + val + test) == sorted(
        row for row in rows if row[0] in eligible_users
    )
    for holdout in (val, test):
        assert Counter(
            user for user, _, rating in holdout if rating >= 8
        ) == dict.fromkeys(eligible_users, 2)


def test_split_dataset_audits_output_and_overwrites_on_rerun(spark, tmp_path):
    ratings_path = write_tables(tmp_path, {"ratings": RATINGS}) + "/ratings.parquet"
    output_dir = str(tmp_path / "split")
    split_dataset(
        spark, ratings_path, output_dir, SplitSettings(min_positive=1, holdout_size=1)
    )
    audit = split_dataset(spark, ratings_path, output_dir, SPLIT_SETTINGS).audit
    assert get_item_ids_by_split(read_split(spark, output_dir)) == [
        [101, 102, 107],
        [103, 105],
        [104, 106],
    ]
    expected = [("positives", 6, 1, 6, 6, 2, 2), ("train", 3, 1, 3, 3, 0, 0)]
    assert_same_rows(
        audit, [*expected, ("val", 2, 1, 2, 2, 0, 2), ("test", 2, 1, 2, 2, 2, 0)]
    )


def test_audit_detects_leakage_without_shuffling_by_user_item_pair(spark):
    ratings = create_df(spark, RATINGS)
    audit = audit_split(
        ratings,
        split_ratings(ratings, SPLIT_SETTINGS)._replace(train=ratings.union(ratings)),
        SPLIT_SETTINGS,
    )
    assert not re.search(
        r"Exchange hashpartitioning\(.*item_id", get_physical_plan(audit)
    )
    assert_same_rows(audit.filter("stage = 'train'"), [("train", 16, 2, 2, 14, 2, 2)])


def test_read_split_rejects_partial_write(spark, tmp_path):
    ratings = create_df(spark, RATINGS)
    with pytest.raises(Exception, match="stopped"):
        write_split(
            Split(ratings, ratings, ratings.filter("raise_error('stopped') IS NULL")),
            str(tmp_path),
        )
    with pytest.raises(RuntimeError, match="not written to the end"):
        read_split(spark, str(tmp_path))


def test_incremental_refresh_matches_full_recompute(spark, awkward_dir, tmp_path):
    ratings = table(spark, awkward_dir, "ratings")
    events = table(spark, awkward_dir, "rating_events")
    write_split(split_ratings(ratings), str(tmp_path))
    assert refresh_split(ratings, events, str(tmp_path)).count() > 0
    assert refresh_split(ratings, events, str(tmp_path)).count() == 0
    expected_split = split_ratings(
        create_df(
            spark,
            [row[:3] for row in rows_of(run_duckdb_sql(UPSERT_RATINGS, awkward_dir))],
        )
    )
    assert list(map(rows_of, read_split(spark, str(tmp_path)))) == list(
        map(rows_of, expected_split)
    )


def test_refreshes_are_cumulative_atomic_and_reset_by_overwrite(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def read_split_rows():
        return list(map(rows_of, read_split(spark, str(tmp_path))))

    ratings = table(spark, awkward_dir, "ratings")
    events = table(spark, awkward_dir, "rating_events")
    original_rows = list(
        map(rows_of, write_split(split_ratings(ratings), str(tmp_path)))
    )
    refresh_split(ratings, events.filter("event_id % 2 = 0"), str(tmp_path))
    rows_after_first_refresh = read_split_rows()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(files, "mark_complete", None)
        refresh_split(ratings, events.filter("event_id % 2 != 0"), str(tmp_path))
    assert read_split_rows() == rows_after_first_refresh != original_rows

    refresh_split(ratings, events.filter("event_id % 2 != 0"), str(tmp_path))
    merged_df = create_df(
        spark, [row[:3] for row in rows_of(run_duckdb_sql(UPSERT_RATINGS, awkward_dir))]
    )
    assert read_split_rows() == list(map(rows_of, split_ratings(merged_df)))
    write_split(split_ratings(ratings), str(tmp_path))
    assert read_split_rows() == original_rows


def test_refresh_rejects_mismatched_ratings_but_accepts_already_merged_events(
    spark, tmp_path
):
    original_rows = list(
        map(
            rows_of,
            write_split(
                split_ratings(create_df(spark, RATINGS), SPLIT_SETTINGS), str(tmp_path)
            ),
        )
    )
    events = feed(spark, (1, 108, 9.0, 1))
    for mismatched_ratings in (
        RATINGS[1:],
        [*RATINGS, (1, 200, 5.0)],
        [(1, 101, 8.0), *RATINGS[1:]],
    ):
        with pytest.raises(ValueError, match="other ratings"):
            refresh_split(
                create_df(spark, mismatched_ratings),
                events,
                str(tmp_path),
                SPLIT_SETTINGS,
            )
    assert list(map(rows_of, read_split(spark, str(tmp_path)))) == original_rows

    merged_df = create_df(spark, [*RATINGS, (1, 108, 9.0)])
    refresh_split(merged_df, events, str(tmp_path), SPLIT_SETTINGS)
    assert list(map(rows_of, read_split(spark, str(tmp_path)))) == list(
        map(rows_of, split_ratings(merged_df, SPLIT_SETTINGS))
    )


def feed(spark, *events):
    """Build a DataFrame of rating events for user 1 from `(event_id, item_id, rating, day)` tuples."""
    timestamps = {day: datetime(2024, 2, day) for day in range(1, 10)}
    rows = [
        (event_id, 1, item, rating, timestamps[day], timestamps[9])
        for event_id, item, rating, day in events
    ]
    return create_df(spark, rows, RATING_EVENTS_SCHEMA)


def test_merge_handles_redelivered_and_out_of_order_events(spark, tmp_path):
    initial_ratings = create_df(
        spark, [(1, 1, 5.0), (1, 1, 6.0), (1, 2, 5.0), (1, 3, 5.0), (1, 3, 5.0)]
    )
    newer_events = feed(spark, (7, 1, 0.0, 5), (8, 2, 9.0, 5))
    older_events = feed(spark, (9, 1, 4.0, 2), (6, 2, 1.0, 5), (5, 4, 2.0, 1))
    merge_feed(newer_events, str(tmp_path), initial_ratings)
    expected = [(1, 2, 9.0, 8), (1, 3, 5.0, None), (1, 3, 5.0, None), (1, 4, 2.0, 5)]
    for events in (older_events, newer_events):
        assert_same_rows(merge_feed(events, str(tmp_path)), expected)


def test_failed_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    merge_feed(feed(spark), str(tmp_path), create_df(spark, [(1, 1, 5.0)]))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(files, "mark_complete", None)
        merge_feed(feed(spark, (1, 1, 9.0, 1)), str(tmp_path))
    assert_same_rows(read_ratings(spark, str(tmp_path)), [(1, 1, 5.0)])
    assert_same_rows(
        merge_feed(feed(spark, (1, 1, 9.0, 1)), str(tmp_path)), [(1, 1, 9.0, 1)]
    )

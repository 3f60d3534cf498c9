"""Test that streaming jobs match their reference SQL regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import csv
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tastegrid.operators.outside_lists import OutsideLists
from tastegrid.queries import streams_sql
from tastegrid.queries.inputs import load_saved_model, table
from tastegrid.queries.preparation_sql import CLEAN_RATINGS
from tastegrid.sources.tables import RATING_EVENTS_SCHEMA
from tastegrid.streaming.activity import DailyTopItems, EligibleUsers
from tastegrid.streaming.change_log import ChangeLog, build_pushdown_filter
from tastegrid.streaming.cleaning import CleanRatingsJob, read_landing_folder
from tastegrid.streaming.job import FeedJob, read_feed
from tastegrid.streaming.monitoring import ListHits, ModelError
from tastegrid.streaming.ratings import ItemScores, LatestRatings
from tastegrid.streaming.recommendations import FreshRecommendations
from tests.made_up_tables import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    new_session,
)

EXPECTED_SQL_BY_JOB = {
    LatestRatings: streams_sql.STREAM_LATEST_RATINGS,
    ItemScores: streams_sql.STREAM_ITEM_SCORES,
    DailyTopItems: streams_sql.STREAM_DAILY_TOP_ITEMS,
    EligibleUsers: streams_sql.STREAM_ELIGIBLE_USERS,
    ModelError: streams_sql.STREAM_MODEL_ERROR,
    ListHits: streams_sql.STREAM_LIST_HITS,
    FreshRecommendations: streams_sql.STREAM_REFRESH_RECS,
}


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the sink write, so the batch is replayed."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restarts(spark, job_factory: Callable[[str], FeedJob], base_dir: Path):
    """Run a job over three feed files, failing the second batch once before and once after its final write."""
    events = generate_edge_case_tables()["rating_events"]
    feed_dir = base_dir / "feed"
    job_dir = base_dir / "job"
    feed_dir.mkdir()

    def write_feed_file(file_index: int) -> None:
        pq.write_table(
            create_arrow_table(events[file_index::3], RATING_EVENTS_SCHEMA),
            feed_dir / f"{file_index}.parquet",
        )

    def process_available(job: FeedJob):
        return job.catch_up(read_feed(spark, str(feed_dir), files_per_batch=1))

    def fail_write(*_):
        raise InterruptedError("stopped by the test")

    write_feed_file(0)
    process_available(job_factory(str(job_dir)))
    write_feed_file(1)
    failing_job = job_factory(str(job_dir))
    failing_job.table.upsert = failing_job.table.replace = fail_write
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        process_available(failing_job)
    process_available(job_factory(str(job_dir)))
    delete_last_commit(job_dir)
    write_feed_file(2)
    return process_available(job_factory(str(job_dir)))


@pytest.fixture(scope="module")
def results(spark, awkward_dir, tmp_path_factory) -> Iterator[dict[type, Future]]:
    model = load_saved_model(spark, awkward_dir)
    external_recs = OutsideLists(table(spark, awkward_dir, "rec_lists"))
    extra_args = {
        ModelError: [model],
        FreshRecommendations: [model],
        ListHits: [external_recs],
    }

    def run_job(job_cls: type[FeedJob], base_dir: Path):
        return run_with_restarts(
            spark,
            lambda path: job_cls(spark, path, *extra_args.get(job_cls, [])),
            base_dir,
        )

    pool = ThreadPoolExecutor(4)
    yield {
        job_cls: pool.submit(run_job, job_cls, tmp_path_factory.mktemp("stream"))
        for job_cls in EXPECTED_SQL_BY_JOB
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_feed_jobs_handle_restarts_late_events_and_redelivery(
    results, awkward_dir, job
):
    assert_matches_sql(results[job].result(), EXPECTED_SQL_BY_JOB[job], awkward_dir)


def test_landing_files_are_cleaned_exactly_once(spark, awkward_dir, tmp_path):
    rows = generate_edge_case_tables()["raw_ratings"]
    header = ["user_id", "anime_id", "rating", "note"]
    landing_dir = tmp_path / "in"
    landing_dir.mkdir()
    for file_index in range(3):
        with open(
            landing_dir / f"{file_index}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file).writerows(
                [header, *((*row, "ignored") for row in rows[file_index::3])]
            )
        cleaned_df = CleanRatingsJob(spark, str(tmp_path / "job")).catch_up(
            read_landing_folder(spark, str(landing_dir), header)
        )
        delete_last_commit(tmp_path / "job")
    assert_matches_sql(cleaned_df, CLEAN_RATINGS, awkward_dir)


def test_running_job_processes_new_files(spark, awkward_dir, tmp_path):
    events = generate_edge_case_tables()["rating_events"]
    feed_dir = tmp_path / "feed"
    job = LatestRatings(spark, str(tmp_path / "job"))
    feed_dir.mkdir()
    assert job.read().isEmpty()
    query = job.start(read_feed(spark, str(feed_dir)), interval="100 milliseconds")
    try:
        for file_index in range(2):
            pq.write_table(
                create_arrow_table(events[file_index::2], RATING_EVENTS_SCHEMA),
                tmp_path / "next.parquet",
            )
            (tmp_path / "next.parquet").rename(feed_dir / f"{file_index}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.read(), EXPECTED_SQL_BY_JOB[LatestRatings], awkward_dir)


def test_read_feed_rejects_missing_columns(spark, awkward_dir):
    with pytest.raises(ValueError, match="lacks the columns"):
        read_feed(spark, f"{awkward_dir}/ratings.parquet")


def test_change_log_compacts_and_deletes_only_parts_it_wrote(spark, tmp_path):
    schema, expected = "key long, value long", {}

    def create_change_log() -> ChangeLog:
        return ChangeLog(
            spark, str(tmp_path), schema, ["key"], live="value > 0", compact_every=2
        )

    log = create_change_log()
    for batch_id, changes in enumerate(
        [{1: 1, 2: 1}, {2: 0}, {3: 3}, {2: 4}, {1: 0}, {}, {3: 7}]
    ):
        log = create_change_log() if batch_id == 1 else log
        log.upsert(batch_id, create_df(spark, changes.items(), schema))
        log.upsert(batch_id, create_df(spark, [(9, 9)], schema))
        assert_same_rows(log.read(before=batch_id), expected.items())
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(log.read(), expected.items())
    assert sorted(part.name[9:] for part in tmp_path.iterdir()) == [
        "0-whole",
        "4-whole",
        "5-changes",
        "6-folded",
    ]


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_deleted_outlier_rating_does_not_affect_mean(spark, tmp_path, files_per_batch):
    (tmp_path / "feed").mkdir()
    for day, events in enumerate(
        [[(1, 1, 7, 8.0), (2, 2, 7, 1e18)], [(3, 2, 7, 0.0)]], 1
    ):
        rows = [
            (*event, datetime(2024, 2, day), datetime(2024, 2, day)) for event in events
        ]
        pq.write_table(
            create_arrow_table(rows, RATING_EVENTS_SCHEMA),
            tmp_path / "feed" / f"{day}.parquet",
        )
        os.utime(tmp_path / "feed" / f"{day}.parquet", (day, day))
    stream_df = read_feed(spark, str(tmp_path / "feed"), files_per_batch)
    assert_same_rows(
        ItemScores(spark, str(tmp_path / "job")).catch_up(stream_df), [(7, 1, 8.0, 8.0)]
    )


def test_small_batches_avoid_full_table_scan_and_rewrite(spark, tmp_path):
    session = new_session(spark, {"spark.sql.adaptive.enabled": False})
    schema = "key long, value long"
    log = ChangeLog(
        session, str(tmp_path), schema, ["key"], live="value != 0", compact_every=3
    )
    unsorted_df = session.range(400_000, numPartitions=1).selectExpr(
        "id * 7919 % 400000 AS key", "xxhash64(id) AS value"
    )
    log.upsert(0, unsorted_df)
    for batch_id, change in enumerate([(5, 1), (6, 0), (5, 3), (7, 4), (8, 5)], 1):
        log.upsert(batch_id, create_df(session, [change], schema))
    assert [part.name[9:] for part in sorted(tmp_path.iterdir())] == [
        "0-whole",
        "3-folded",
        "4-changes",
        "5-folded",
    ]

    matched_df = log.read(
        keys=build_pushdown_filter(
            create_df(session, [(5, 0), (6, 0), (8, 0)], schema), "key"
        )
    )
    assert_same_rows(matched_df.collect(), [(5, 3), (8, 5)])
    largest_scan = (
        matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    )
    assert 0 < largest_scan.metrics().apply("numOutputRows").value() <= 40_000

"""Tests for reading CSV exports. All inputs are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import csv
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tastegrid.plans.prepare import prepare, prepare_items
from tastegrid.settings import PrepareSettings
from tastegrid.sources.csv import read_csv
from tastegrid.sources.tables import TableFolder
from tastegrid.streaming.cleaning import CleanRatingsJob, read_landing_folder
from tests.support import LARGE_SCALE_CONF, assert_same_rows, new_session

HEADER = ["user_id", "anime_id", "rating"]
VALID_LINES = [f"user{number},1,8" for number in range(400)]
LINE_BREAK_VALUES = [
    "a\r\nb",
    "a\nb",
    "a\rb",
    "a\r",
    "\n\n",
    'say "a",\r\n"b"',
    "plain",
]


@pytest.fixture(scope="module")
def in_blocks(spark):
    """Return a session that splits input files into partitions of a few lines each."""
    return new_session(
        spark, {**LARGE_SCALE_CONF, "spark.sql.files.maxPartitionBytes": 500}
    )


def write_rows(path: Path, rows: list, line_ending: str) -> str:
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_ending).writerows(rows)
    return str(path)


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([",".join(HEADER), *lines]), encoding="utf-8")
    return str(path)


def test_random_fields_round_trip_across_partitions_with_lf_and_crlf(
    in_blocks, tmp_path
):
    rng = random.Random(0)
    header = ["a", "", "two\nlines", "A"]
    rows = [
        ["".join(rng.choices('"",,\n\r é\\x', k=rng.randrange(9))) for _ in header]
        for _ in range(500)
    ]
    rows[7][1] = "a field of many blocks\n" * 100
    write_rows(tmp_path / "lf.csv", [header, *rows[:250]], "\n")
    write_rows(tmp_path / "crlf.csv", [header, *rows[250:]], "\r\n")
    assert_same_rows(
        read_csv(in_blocks, str(tmp_path)),
        [[field or None for field in row] for row in rows],
    )


@pytest.mark.parametrize(
    "line, key", [('5"tall,1,8', '5"tall'), ('"two\nlines",1,8', "two\nlines")]
)
def test_file_stays_splittable_with_quote_or_newline_in_key(
    in_blocks, tmp_path, line, key
):
    df = read_csv(
        in_blocks,
        write_lines(
            tmp_path / "r.csv", [*VALID_LINES[:200], line, '6",1,8', *VALID_LINES[200:]]
        ),
    )
    assert_same_rows(
        df,
        [
            (key, "1", "8"),
            ('6"', "1", "8"),
            *(valid_line.split(",") for valid_line in VALID_LINES),
        ],
    )
    assert df.select(spark_partition_id()).distinct().count() > 5


@pytest.mark.parametrize("later", [[], ['"quoted, later",1,8']])
def test_unclosed_quote_raises_or_affects_only_its_row(in_blocks, tmp_path, later):
    csv_path = write_lines(
        tmp_path / "bad.csv",
        [*VALID_LINES[:100], '"oops,1,8', *VALID_LINES[100:], *later],
    )
    with pytest.raises(ValueError, match="bad.csv never closes"):
        prepare(in_blocks, csv_path, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    assert read_csv(in_blocks, csv_path, multiline=False).filter(
        "rating = '8'"
    ).count() == 400 + len(later)


def test_stream_fails_on_unclosed_quote_and_resumes_after_file_is_fixed(
    spark, tmp_path
):
    def run_stream(line: str):
        write_lines(
            tmp_path / "in" / "odd [1].csv",
            [*VALID_LINES[:100], line, *VALID_LINES[100:]],
        )
        landing = read_landing_folder(spark, str(tmp_path / "in"), HEADER)
        return CleanRatingsJob(spark, str(tmp_path / "job")).catch_up(landing)

    with pytest.raises(StreamingQueryException, match="csv never closes"):
        run_stream('"oops,1,8')
    assert run_stream("oops,1,8").count() == 401


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_all_jobs_preserve_line_breaks_inside_fields(spark, tmp_path, ending):
    ratings = write_rows(
        tmp_path / "in" / "r.csv",
        [HEADER, *((key, 1, 8) for key in LINE_BREAK_VALUES)],
        ending,
    )
    titles = write_rows(
        tmp_path / "t.csv",
        [("anime_id", "title", "genres"), *((1, t, t) for t in LINE_BREAK_VALUES)],
        ending,
    )
    out = TableFolder(spark, str(tmp_path / "out"))

    prepare(spark, ratings, out.root, settings=PrepareSettings(sample_size=0))
    assert_same_rows(out.read("user_keys").select("user_key"), zip(LINE_BREAK_VALUES))
    assert_same_rows(
        prepare_items(spark, titles, out.root),
        [(1, text, text) for text in LINE_BREAK_VALUES],
    )
    streamed = CleanRatingsJob(spark, out.root).catch_up(
        read_landing_folder(spark, str(tmp_path / "in"), HEADER)
    )
    assert_same_rows(streamed, [(key, 1, 8.0) for key in LINE_BREAK_VALUES])


def test_rejects_multiline_files_with_mismatched_headers(spark, tmp_path):
    write_rows(tmp_path / "a.csv", [HEADER, ("two\nlines", 2, 3)], "\n")
    write_rows(tmp_path / "b.csv", [HEADER[::-1], (3, 2, 1)], "\n")
    with pytest.raises(Exception, match=r"the header of \S+\.csv is not"):
        read_csv(spark, str(tmp_path)).filter("rating = '3'").collect()

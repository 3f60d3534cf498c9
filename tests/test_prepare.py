from __future__ import annotations

import csv
import math
import re
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tastegrid.functions.numbers import parse_id, parse_number
from tastegrid.plans.prepare import extend_user_keys, prepare, prepare_items, quarantine
from tastegrid.settings import PrepareSettings
from tastegrid.sources.csv import has_multiline_fields, read_csv, write_csv
from tastegrid.sources.tables import SCHEMAS, TableFolder, VersionedFolder
from tests.made_up_tables import (
    MALFORMED_NUMBERS,
    EDGE_CASE_STRINGS,
    generate_edge_case_tables,
)
from tests.support import assert_same_rows, create_df, rows_of

# Synthetic CSV exports with deliberately invalid rows.
RATINGS_CSV = "user_id,anime_id,rating\n10,1,9\n10,1,9\n2,1,7\n9,6,11\n1,3,0\n,4,8\n2,abc,8\n2,5,\n"
ITEMS_CSV = (
    'Show ID,Name,Tags\n1,"say ""hi"", ok","Action, Drama"\n2,No genres,\n'
    '12.0,"Two\nlines",Comedy\nx,Bad id,Action\n3,,Drama\n'
)
PREPARE_SETTINGS = PrepareSettings(
    item_id_col="Show ID", title_col="Name", genres_col="Tags", sample_size=3
)


def write_text_file(path: Path, text: str) -> str:
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def reference_parse_number(text: str | None) -> tuple[float | None, int | None]:
    is_decimal = text and re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
    )
    if not is_decimal or not math.isfinite(float(text)):
        return None, None
    rounded = int(Decimal(text).to_integral_value(ROUND_HALF_UP)) if float(text) else 0
    return float(text), rounded if -(2**63) <= rounded < 2**63 else None


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("0123456789" + "9.eE+- \t\vdx", max_size=9), min_size=60, max_size=60
    )
)
def test_numbers_are_parsed_exactly(spark, texts):
    texts = [
        *texts,
        *MALFORMED_NUMBERS,
        "0e999",
        "1e-999999999",
        "12\n",
        "\x0112",
        "0" * 60 + "7",
        "0." + "4" + "9" * 60,
    ]
    column = col("text")
    parsed = create_df(spark, zip(texts), "text string").select(
        column, parse_number(column), parse_id(column)
    )
    assert_same_rows(
        parsed, [(text, *reference_parse_number(text)) for text in texts], tolerance=0
    )


def test_prepare_writes_all_tables(spark, tmp_path):
    out = tmp_path / "out"
    paths = (
        write_text_file(tmp_path / "r.csv", RATINGS_CSV),
        str(out),
        write_text_file(tmp_path / "i.csv", ITEMS_CSV),
    )
    prepared = prepare(spark, *paths, PREPARE_SETTINGS)
    output_tables = TableFolder(spark, str(out))

    assert_same_rows(
        prepared.ratings, [(1, 1, 9.0), (1, 1, 9.0), (2, 1, 7.0), (3, 6, 11.0)]
    )
    assert tuple(prepared.summary) == (4, 3, 2, 7.0, 11.0, 9.0)
    assert_same_rows(output_tables.read("user_keys"), [("10", 1), ("2", 2), ("9", 3)])
    items = [
        (1, 'say "hi", ok', "Action, Drama"),
        (2, "No genres", None),
        (12, "Two\nlines", "Comedy"),
    ]
    assert_same_rows(output_tables.read("items"), items)
    assert output_tables.read("ratings_sample").count() == 3
    footers = (pq.read_metadata(part) for part in out.glob("*/*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_rerun_overwrites_output_and_accepts_arbitrary_column_names(spark, tmp_path):
    out = str(tmp_path / "out")
    prepare(spark, write_text_file(tmp_path / "first.csv", RATINGS_CSV), out)
    custom_settings = PrepareSettings(
        user_col="who.`is`", item_col="what", rating_col="how good", delimiter=";"
    )
    second_csv = write_text_file(
        tmp_path / "second.csv", "how good;x;what;who.`is`\r\n7.5;;4;a,b\r\n"
    )
    prepare(spark, second_csv, out, settings=custom_settings)
    for name in ("ratings", "ratings_sample"):
        assert_same_rows(TableFolder(spark, out).read(name), [(1, 4, 7.5)])


def test_missing_input_fails_before_writing_output(spark, tmp_path):
    existing = write_text_file(tmp_path / "r.csv", RATINGS_CSV)
    missing = str(tmp_path / "gone.csv")
    out = tmp_path / "out"
    for ratings_csv, items_csv in ((missing, None), (existing, missing)):
        with pytest.raises(FileNotFoundError, match="gone.csv"):
            prepare(spark, ratings_csv, str(out), items_csv)
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        prepare_items(spark, missing, str(out))
    assert not out.exists()


def test_genres_are_optional(spark, tmp_path):
    prepare_settings = PrepareSettings(
        item_id_col="Show ID", title_col="Name", genres_col=None
    )
    items = prepare_items(
        spark,
        write_text_file(tmp_path / "i.csv", ITEMS_CSV),
        str(tmp_path / "out"),
        prepare_settings,
    )
    assert items.columns == ["item_id", "title"] and items.count() == 3


@pytest.mark.parametrize(
    "extra", [[], ["two\nlines", "\n", "carriage\rreturn", "both\r\nkinds"]]
)
def test_csv_round_trip_preserves_all_characters(spark, tmp_path, extra):
    texts = [text for text in EDGE_CASE_STRINGS if "\n" not in (text or "")] + extra
    write_csv(
        create_df(
            spark, [(text, "-", text) for text in texts], "a string, b string, c string"
        ),
        str(tmp_path),
    )
    assert has_multiline_fields(spark, str(tmp_path)) == bool(extra)
    assert_same_rows(
        read_csv(spark, str(tmp_path)),
        [(text or None, "-", text or None) for text in texts],
    )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_text_file(tmp_path / "a.csv", "user_id,anime_id,rating\n1,2,3\n")
    write_text_file(tmp_path / "b.csv", "anime_id,user_id,rating\n2,1,3\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()


def test_valid_and_quarantined_rows_reconcile_with_skewed_user_key(huge, tmp_path):
    rows = generate_edge_case_tables()["raw_ratings"]
    with open(tmp_path / "r.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([("user_id", "anime_id", "rating"), *rows])
    valid_rows = [
        (key, reference_parse_number(item)[1], reference_parse_number(rating)[0])
        for key, item, rating in rows
    ]
    valid_rows = [
        (key, item, rating)
        for key, item, rating in valid_rows
        if key and item is not None and (rating or 0) > 0
    ]
    user_ids = {
        key: user_id
        for user_id, key in enumerate(
            sorted({key for key, _, _ in valid_rows}, key=str.encode), 1
        )
    }

    prepared = prepare(huge, str(tmp_path / "r.csv"), str(tmp_path / "out"))
    assert_same_rows(
        prepared.ratings,
        [(user_ids[key], item, rating) for key, item, rating in valid_rows],
    )
    assert quarantine(
        read_csv(huge, str(tmp_path / "r.csv")), str(tmp_path / "out")
    ).count() == len(rows) - len(valid_rows)


def test_user_key_mapping_is_append_only(spark, tmp_path):
    def load(*keys):
        raw_ratings = create_df(
            spark, [(key, "1", "8") for key in keys], SCHEMAS["raw_ratings"]
        )
        return rows_of(extend_user_keys(raw_ratings, str(tmp_path)))

    assert load("m", "x", "m") == [("m", 1, True), ("x", 2, True)]
    assert load("z", "x", "a", None) == [
        ("a", 3, True),
        ("m", 1, False),
        ("x", 2, False),
        ("z", 4, True),
    ]
    version_before = VersionedFolder(spark, str(tmp_path)).current()
    assert load("z", "x", "a") == [
        ("a", 3, False),
        ("m", 1, False),
        ("x", 2, False),
        ("z", 4, False),
    ]
    assert VersionedFolder(spark, str(tmp_path)).current() == version_before


def test_prepare_keeps_ids_stable_with_persistent_mapping(spark, tmp_path):
    def run_prepare(text):
        csv_path = write_text_file(tmp_path / "r.csv", text)
        return rows_of(
            prepare(
                spark,
                csv_path,
                str(tmp_path / "out"),
                mapping_dir=str(tmp_path / "keys"),
            ).ratings
        )

    initial_rows = run_prepare(RATINGS_CSV)
    assert run_prepare(RATINGS_CSV + "0 sorts first,1,5\n") == [
        *initial_rows,
        (4, 1, 5.0),
    ]

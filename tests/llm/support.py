"""Helpers for building small test corpora. All text defined here is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, get_test_data_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion ly wh".split(),
    "de": "sch ein ung keit lich ch tz pf ge be ü ö ß".split(),
    "fr": "eau oi ment que ou é è ç aux elle ier le".split(),
    "ru": "ст но то на ен ов ни ра во ко ый щи".split(),
}

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """
    document place digest row rows word n score lang_pred guess fingerprint component_id leader root lines filled
    removed first high size draw source_key copies budget target threshold ids n_tokens counts tokenizer vector bucket
    cell shard query_id rank is_probe count col _key _salt a.b
""".split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from rows of `doc_id, text` and optionally `lang, source`.

    Extra columns are added to test for name collisions with the operators' internal columns.
    """
    padded_rows = [
        (*row, *[None] * (4 - len(row)), None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return add_conflicting_columns(
        create_df(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(partitions)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, a duplicate row, and an ID with two texts."""
    duplicate_row = (first_id, generate_text(first_id, 30), "en", "odd")
    return [
        duplicate_row,
        duplicate_row,
        (first_id + 1, None, "en", "odd"),
        (first_id + 2, "", None, "odd"),
        (first_id + 3, " \t\r\n\v\f", "en", None),
        (first_id + 4, "12 34 !?", "en", ""),
        (first_id + 5, generate_text(first_id + 5, 70_000), "en", "odd"),
        (first_id + 6, generate_text(first_id + 6, 20), None, None),
        (first_id + 6, generate_text(first_id + 7, 20).upper() + "  É x", "en", None),
        (None, generate_text(first_id + 8, 20), "en", "odd"),
        (None, None, None, None),
    ]


def given(table_name: str, scale: str = "sf0.001") -> pa.Table:
    return pq.read_table(f"{get_test_data_dir(scale)}/{table_name}.parquet")


def run_duckdb_query(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()

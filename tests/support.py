"""Test helpers for building small tables, comparing results and checking query plans."""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.session import BROADCAST_BYTES, ROWS_PER_TASK
from tastegrid.sources.tables import RATINGS_SCHEMA, SCHEMAS

# Exercise large-scale code paths on small data: low broadcast and skew thresholds, and no partition coalescing.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: 1500,
    ROWS_PER_TASK: 100,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.session.timeZone": "Pacific/Auckland",
}

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n(?:.*Sort .*\n)?.*SinglePartition"
)


def get_test_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = RATINGS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def generate_user_ratings(
    spark: SparkSession, n_users: int, ratings_per_user: int
) -> DataFrame:
    """Generate `ratings_per_user` ratings for each user from a catalog of 40 items."""
    user_expr = f"id DIV {ratings_per_user}"
    columns = [
        f"{user_expr} AS user_id",
        f"pmod(hash({user_expr}) + id, 40) AS item_id",
        "1D + pmod(hash(id), 10) AS rating",
    ]
    return spark.range(0, n_users * ratings_per_user, numPartitions=2).selectExpr(
        *columns
    )


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write each table to Parquet with its standard schema, without using Spark."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    return (
        (0,)
        if value is None
        else (1, round(value, 7) if isinstance(value, float) else value)
    )


def rows_of(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect the rows into a sorted list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_sort_key)


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal ignoring order, comparing floats within `tolerance`."""
    actual, expected = rows_of(actual), rows_of(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _is_close(left, right, tolerance)
    ]
    assert not mismatches and len(actual) == len(
        expected
    ), f"{len(actual)} rows for {len(expected)}; first: {mismatches[:3]}"


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the standard tables in `data_dir`."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same column names, types and rows as the DuckDB result of `sql`."""
    expected = run_duckdb_sql(sql, data_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected)


def new_session(
    spark: SparkSession, conf_overrides: Mapping[str, object]
) -> SparkSession:
    """Create a session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in conf_overrides.items():
        session.conf.set(key, str(value))
    return session


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of the Spark stages run inside the block."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(job_tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stages.extend(
        map(
            jvm_sc.statusStore().lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
    )


def get_physical_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(table: DataFrame) -> None:
    assert not UNSCALABLE_PLAN_PATTERN.findall(get_physical_plan(table))


@contextmanager
def scalable_plans_only() -> Iterator[None]:
    """Assert that every checkpoint and Parquet write inside the block has a scalable plan.

    Both truncate lineage, so their plans do not appear in the plan of the final result.
    """
    original_checkpoint = ClassicDataFrame.checkpoint
    original_write = DataFrameWriter.parquet

    def checked_checkpoint(table: DataFrame) -> DataFrame:
        assert_scalable_plan(table)
        return original_checkpoint(table)

    def checked_write(writer: DataFrameWriter, *args: object, **kwargs: object) -> None:
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(ClassicDataFrame, "checkpoint", checked_checkpoint):
        with patch.object(DataFrameWriter, "parquet", checked_write):
            yield

"""Read and write CSV exports with a header. Fields are read as strings, so a bad value can't change a column's type."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    from_csv,
    inline,
    last,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tastegrid.settings import require
from tastegrid.sources import files

# RFC 4180: a quote is escaped by doubling it, and whitespace is part of the field. An empty field is null.
# With `enforceSchema` off, a file with a mismatched header raises an error instead of misaligning columns.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
# Quote state at the end of a line: between rows, inside a quoted field, or malformed (a quote inside such a field
# that is neither escaped nor a valid closing quote).
_OUTSIDE, _INSIDE, _BROKEN = range(3)


def read_csv(
    spark: SparkSession, path: str, delimiter: str = ",", multiline: bool | None = None
) -> DataFrame:
    """Read a CSV file, folder or glob, with parallelism that scales with its size. Fields are preserved verbatim.

    `multiline` specifies whether quoted fields contain line breaks; if unset, it is detected with a quick scan. An
    unclosed quote then raises an error that names the file. With `multiline=False` it corrupts only its own row.
    """
    files.require_input(spark, path)
    return read_csv_files(spark, [path], delimiter, multiline)


def read_csv_files(
    spark: SparkSession,
    paths: list[str],
    delimiter: str,
    multiline: bool | None,
    header: Sequence[str] = (),
) -> DataFrame:
    """Read multiple paths like `read_csv`, optionally with an expected `header`."""
    reader = spark.read.options(**CSV_OPTIONS, sep=delimiter)
    if header:
        reader = reader.schema(
            StructType([StructField(name, StringType()) for name in header])
        )
    if multiline is None:
        multiline = has_multiline_fields(spark, paths, delimiter)
    if not multiline:
        return reader.csv(paths)

    # Spark's `multiLine` mode reads each file in a single task and parses everything after a stray quote as one field.
    column_names = reader.csv(paths, multiLine=True).columns
    lines = _read_lines_with_quote_state(spark, paths, delimiter)
    schema = ", ".join(f"field{index} string" for index in range(len(column_names)))
    fields = from_csv(
        "value",
        schema,
        {**CSV_OPTIONS, "sep": delimiter, "lineSep": "\n", "multiLine": "true"},
    )
    rows = _rows(lines, _find_multiline_spans(lines)).filter(trim("value") != "")
    return (
        rows.filter(_is_data_row(fields, column_names))
        .select(inline(array(fields)))
        .toDF(*column_names)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Append a DataFrame to a folder of CSV files, in a format that round-trips through `read_csv`."""
    df.write.options(**CSV_OPTIONS).csv(path, mode="append")


def has_multiline_fields(
    spark: SparkSession, paths: str | list[str], delimiter: str = ","
) -> bool:
    """Return whether any quoted field continues past the end of a line."""
    return (
        spark.read.text(paths)
        .filter(_ends_inside_quotes(col("value"), delimiter))
        .count()
        > 0
    )


def _ends_inside_quotes(line: Column, delimiter: str) -> Column:
    """Check whether a line that starts a row ends inside a quoted field.

    Only a quote at the start of a field opens a quoted field, so `5"tall` is plain text.
    """
    delimiter_pattern = rf"\Q{delimiter}\E"
    field_pattern = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))(?:(?!{delimiter_pattern}).)*+'
    return line.contains('"') & line.rlike(
        rf'(?s)\A(?:{field_pattern}{delimiter_pattern})*+"{_QUOTED_TEXT_PATTERN}\z'
    )


def _read_lines_with_quote_state(
    spark: SparkSession, paths: list[str], delimiter: str
) -> DataFrame:
    """Read each line with its position and `ends`, the line's final quote state indexed by its initial state."""
    line = col("value")
    is_valid_continuation = line.rlike(
        rf'\A{_QUOTED_TEXT_PATTERN}(?:\z|"(?:\Q{delimiter}\E|\r?\z))'
    )
    from_outside, from_inside = (
        _ends_inside_quotes(text, delimiter) for text in (line, concat(lit('"'), line))
    )
    end_states = array(
        from_outside.cast("int"),
        when(is_valid_continuation, from_inside.cast("int")).otherwise(_BROKEN),
    )
    return spark.read.text(paths, lineSep="\n").select(
        "value",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        when(line.contains('"'), end_states).alias("ends"),
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the blocks whose lines must be sorted. `stretch` is the first block of their span of complete rows.

    These are each file's first block, which holds the header, and any block with a line break inside a row. Each block
    is reduced to its final quote state for both initial states, so only one row per input split is collected.
    """
    transitions_sql = (
        "sort_array(collect_list(struct(serial, ends)) FILTER (WHERE ends IS NOT NULL))"
    )
    merge_sql = f"(places, step) -> transform(places, place -> coalesce(get(step.ends, place), {_BROKEN}))"
    blocks = lines.groupBy("file", "block").agg(
        expr(
            f"aggregate({transitions_sql}, array({_OUTSIDE}, {_INSIDE}), {merge_sql}) AS ends"
        ),
        expr(f"bool_or(ends[{_OUTSIDE}] = {_INSIDE}) AS has_breaks"),
    )
    span_blocks = []
    for file, file_blocks in groupby(sorted(blocks.collect()), lambda row: row.file):
        state = _OUTSIDE
        for row in file_blocks:
            if state == _OUTSIDE:
                span_start = row.block
            if state != _OUTSIDE or row.has_breaks or row.block == 0:
                span_blocks.append(
                    {"file": file, "block": row.block, "stretch": span_start}
                )
            state = [*row.ends, _BROKEN][state]
        require(
            state == _OUTSIDE,
            f"a quote after byte {span_start} of {file} never closes; mend it or set multiline off",
        )
    schema = pa.schema(
        {"file": pa.string(), "block": pa.int64(), "stretch": pa.int64()}
    )
    return broadcast(
        lines.sparkSession.createDataFrame(pa.Table.from_pylist(span_blocks, schema))
    )


def _rows(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Assemble lines into `file, is_header, value` rows without terminators. Only lines in `spans` are shuffled."""
    running_window = (
        Window.partitionBy("file", "stretch")
        .orderBy("block", "serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Each line preserves the quote state, toggles it, or resets it regardless of the previous state.
    toggle_count = count_if(expr(f"ends = array({_INSIDE}, {_OUTSIDE})")).over(
        running_window
    )
    reset_offset = expr(
        f"if(ends[{_INSIDE}] IN (ends[{_OUTSIDE}], {_BROKEN}), ends[{_OUTSIDE}] - swaps, NULL)"
    )
    is_row_end = (
        coalesce(last(reset_offset, ignorenulls=True).over(running_window), lit(0))
        + col("swaps")
    ) % 2 == _OUTSIDE
    assembled_rows = (
        lines.join(spans, ["file", "block"])
        .withColumn("swaps", toggle_count)
        .withColumn("ends_row", is_row_end.cast("int"))
        .withColumn("row", F.sum("ends_row").over(running_window) - col("ends_row"))
        .groupBy("file", "stretch", "row")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(block, serial, value))).value, chr(10)) AS value"
            )
        )
        .withColumn("is_header", expr("stretch = 0 AND row = 0"))
    )
    single_line_rows = lines.join(spans, ["file", "block"], "left_anti").withColumn(
        "is_header", lit(False)
    )
    columns = [
        "file",
        "is_header",
        "if(endswith(value, chr(13)), left(value, length(value) - 1), value) AS value",
    ]
    return assembled_rows.selectExpr(*columns).union(
        single_line_rows.selectExpr(*columns)
    )


def _is_data_row(fields: Column, column_names: list[str]) -> Column:
    """Build a filter that drops headers matching `column_names` and raises an error on any other header.

    The comparison allows for the column index that Spark appends to duplicate or empty names.
    """
    header_matches = lit(True)
    for index, name in enumerate(column_names):
        actual_name = coalesce(lower(fields[f"field{index}"]), lit("_c"))
        header_matches &= lit(name.lower()).isin(
            actual_name, concat(actual_name, lit(index))
        )
    error_message = concat(
        lit("the header of "), "file", lit(f" is not {column_names}")
    )
    return (
        when(~col("is_header"), True)
        .when(header_matches, False)
        .otherwise(raise_error(error_message))
    )

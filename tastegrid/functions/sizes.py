"""Table size estimation, used to decide whether a table can be broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_WORD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32

# Size of a broadcast row with up to four fixed-width columns.
NARROW_ROW_BYTES = _ROW_OVERHEAD_BYTES + 4 * _WORD_BYTES


def _value_bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"{_WORD_BYTES} + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_bytes_sql(f"{expr}.{field.name}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_bytes = _value_bytes_sql("entry", data_type.elementType)
        if element_bytes.isdigit():
            return f"{_WORD_BYTES} + {element_bytes}L * coalesce(array_size({expr}), 0)"
        return f"{_WORD_BYTES} + coalesce(aggregate({expr}, 0L, (total, entry) -> total + {element_bytes}), 0)"
    return str(_WORD_BYTES)


def total_bytes_sql(df: DataFrame) -> str:
    """Build a SQL aggregate expression that estimates the in-memory size of `df` in bytes."""
    size_exprs = [
        f"{_ROW_OVERHEAD_BYTES}L",
        *(_value_bytes_sql(field.name, field.dataType) for field in df.schema),
    ]
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"


def estimate_table_bytes(df: DataFrame) -> int:
    return df.selectExpr(total_bytes_sql(df)).first()[0]

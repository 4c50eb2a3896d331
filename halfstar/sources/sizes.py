"""Estimate a DataFrame's in-memory size, which can be thousands of times its compressed size on disk."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    map_entries,
    octet_length,
    transform,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Spark gives each value a fixed-width slot of this size and stores string and collection contents separately.
SLOT_BYTES = 8

# Above this file count, a Spark job is faster than reading Parquet footers sequentially.
MAX_FOOTERS = 64

_VARIABLE_WIDTH_TYPES = StringType | BinaryType | StructType | MapType | ArrayType


def estimate_decoded_bytes(df: DataFrame) -> int:
    """Return an upper bound on a DataFrame's decoded size in bytes. Intended for tables that are small on disk.

    Uses Parquet footer statistics when rows and strings come directly from files; otherwise scans in a single task.
    """
    return _measure_bytes_by_scan(df, df.coalesce(1))


def estimate_parquet_decoded_bytes(df: DataFrame) -> int | None:
    """Like ``estimate_decoded_bytes``, but for Parquet-backed DataFrames of any size. Return None for other sources."""
    return None if _get_parquet_source(df) is None else _measure_bytes_by_scan(df, df)


def _measure_bytes_by_scan(df: DataFrame, scan_df: DataFrame) -> int:
    fixed_row_bytes = SLOT_BYTES * (len(df.columns) + 1)
    footer_estimate = _estimate_bytes_from_footers(df, fixed_row_bytes)
    if footer_estimate is not None:
        return footer_estimate
    variable_row_bytes = sum(
        _variable_width_bytes(F.col(f"`{field.name}`"), field.dataType)
        for field in df.schema
    )
    return (
        scan_df.agg(
            F.sum(lit(fixed_row_bytes).cast("long") + variable_row_bytes)
        ).collect()[0][0]
        or 0
    )


def _get_parquet_source(df: DataFrame):
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    is_parquet = (
        node.nodeName() == "LogicalRelation"
        and node.relation().toString().lower() == "parquet"
    )
    return node if is_parquet else None


def _estimate_bytes_from_footers(df: DataFrame, fixed_row_bytes: int) -> int | None:
    plan = df._jdf.queryExecution().optimizedPlan()
    source = _get_parquet_source(df)
    if source is None:
        return None
    variable_width_cols = [
        plan.output().apply(i)
        for i, field in enumerate(df.schema)
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    files = source.relation().inputFiles()
    if len(files) > MAX_FOOTERS or not all(
        source.outputSet().contains(col) for col in variable_width_cols
    ):
        return None

    col_names = [col.name() for col in variable_width_cols]
    files_size = source.relation().sizeInBytes()
    total_bytes = 0
    for path in files:
        for n_rows, string_bytes in _read_row_group_stats(
            df.sparkSession, path, files_size
        ):
            if not string_bytes.keys() >= set(col_names):
                return None
            total_bytes += n_rows * fixed_row_bytes + sum(
                string_bytes[name] for name in col_names
            )
    return total_bytes


@lru_cache(maxsize=4096)
def _read_row_group_stats(
    spark: SparkSession, path: str, files_size: int
) -> list[tuple[int, dict[str, int]]]:
    """Return each row group's row count and unencoded bytes per string column.

    ``files_size`` is part of the cache key, to distinguish a rewritten file from the original.
    """
    jvm, row_group_stats = spark._jvm, []
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    footer = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter(
        hadoop_conf, hadoop_path
    )
    for row_group in footer.getBlocks().toArray():
        string_bytes = {}
        for column_chunk in row_group.getColumns().toArray():
            size_stats = column_chunk.getSizeStatistics()
            if size_stats is not None and (
                size := size_stats.getUnencodedByteArrayDataBytes().orElse(0)
            ):
                string_bytes[column_chunk.getPath().toDotString()] = size
        row_group_stats.append((row_group.getRowCount(), string_bytes))
    return row_group_stats


def _variable_width_bytes(col: Column, data_type: DataType) -> Column | int:
    """Return the size in bytes of a value's variable-width data, excluding its fixed-width slot."""
    if isinstance(data_type, StringType | BinaryType):
        return zeroifnull(octet_length(col)).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            SLOT_BYTES + _variable_width_bytes(col[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _variable_width_bytes(map_entries(col), ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        element_sizes = transform(
            col,
            lambda x: lit(SLOT_BYTES) + _variable_width_bytes(x, data_type.elementType),
        )
        return zeroifnull(
            aggregate(
                element_sizes,
                lit(SLOT_BYTES).cast("long"),
                lambda acc, size: acc + size,
            )
        )
    return 0

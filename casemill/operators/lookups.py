"""Lookup joins that handle any table size and key skew.

Every table that the library broadcasts is first checked by ``checkpoint_and_check_size``. Oversized
tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
"""

from collections.abc import Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    greatest,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from casemill.runtime import checkpoint, estimate_size_bytes, setting

BROADCAST_BYTES_SETTING = "spark.casemill.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
# Conservative size estimate for a row with one or two words and a few numeric columns.
ROW_BYTES = 128
# Hash table overhead per row, and fixed size per field excluding variable-length data.
_ROW_OVERHEAD = 32
_SLOT_BYTES = 8

# Push up to MAX_PUSHED_KEYS keys down to Parquet, as IN lists that it evaluates key by key.
# Pushdown is only worthwhile if the table has at least PUSHED_KEY_BYTES per key.
MAX_PUSHED_KEYS = 8192
PUSHED_KEY_BYTES = 64
_MAX_PUSHDOWN_KEYS = 128
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the size limit for a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def checkpoint_and_check_size(
    df: DataFrame, unpacked_bytes: int = 0
) -> tuple[DataFrame, bool]:
    """Return a checkpoint of ``df`` and whether it fits within the broadcast limit.

    The size is aggregated during checkpointing, and only the total is sent to the driver.
    ``unpacked_bytes`` is the extra size per row that the caller will add before broadcasting.
    """
    row_bytes = (
        _ROW_OVERHEAD + unpacked_bytes + _estimate_value_bytes(struct("*"), df.schema)
    )
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, F.sum(row_bytes).alias("bytes")))
    return checkpointed, (observation.get["bytes"] or 0) <= get_max_broadcast_bytes(
        df.sparkSession
    )


def collect_if_small(df: DataFrame, unpacked_bytes: int = 0) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds the broadcast limit."""
    checkpointed, can_broadcast = checkpoint_and_check_size(df, unpacked_bytes)
    return checkpointed.toArrow() if can_broadcast else None


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates skewed join keys in ``rows``.

    Each side is computed once. ``lookup`` is broadcast if it fits within the broadcast limit.
    """
    checkpointed, can_broadcast = checkpoint_and_check_size(lookup)
    return rows.join(
        broadcast(checkpointed) if can_broadcast else checkpointed, list(on), how
    )


def filter_by_keys(scan: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a Parquet scan to the rows matching ``keys``, a single-column DataFrame.

    Small key sets are pushed down, so the scan skips non-matching pages of a sorted table. Large
    sets are joined to the key column. Other columns are read only for matching files and keys.
    """
    if scan.columns != keys.columns:
        file_path = col("_metadata.file_path")
        matched = checkpoint(
            _filter_with_pushdown(
                scan.select(*keys.columns, file_path.alias("file")), keys
            )
        )
        if (paths := collect_if_small(matched.select("file").distinct())) is not None:
            scan = scan.filter(file_path.isin(paths["file"].to_pylist()))
        keys = matched.drop("file")
    return _filter_with_pushdown(scan, keys)


def _filter_with_pushdown(scan: DataFrame, keys: DataFrame) -> DataFrame:
    [key_col] = keys.columns
    distinct_keys, can_broadcast = checkpoint_and_check_size(keys.dropna().distinct())
    if not can_broadcast:
        return scan.join(distinct_keys, key_col, "left_semi")
    max_keys = min(MAX_PUSHED_KEYS, estimate_size_bytes(scan) // PUSHED_KEY_BYTES)
    hex_keys = distinct_keys.select(F.hex(distinct_keys[key_col].cast("string"))).take(
        max_keys + 1
    )
    if len(hex_keys) > max_keys:
        return scan.join(broadcast(distinct_keys), key_col, "left_semi")

    # Building one SQL string is much faster than creating a Column for each key.
    batches = batched(
        (f"CAST(X'{hex_key}' AS string)" for (hex_key,) in sorted(hex_keys)),
        _MAX_PUSHDOWN_KEYS,
    )
    predicate = " OR ".join(f"`{key_col}` IN ({', '.join(batch)})" for batch in batches)
    with (
        setting(
            scan.sparkSession, _IN_FILTER_THRESHOLD_SETTING, str(_MAX_PUSHDOWN_KEYS)
        ),
        # Constraint propagation would copy the long predicate into every downstream join.
        setting(scan.sparkSession, "spark.sql.constraintPropagation.enabled", "false"),
    ):
        return checkpoint(scan.filter(predicate or "false"))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value within a row, in bytes."""
    slot = lit(_SLOT_BYTES).cast("bigint")
    match kind:
        case StringType() | BinaryType():
            size = slot + octet_length(value)
        case StructType():
            size = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                slot,
            )
        case ArrayType(elementType=element_type):
            size = aggregate(
                value, slot, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
            )
        case MapType():
            size = _estimate_value_bytes(map_keys(value), ArrayType(kind.keyType))
            size += _estimate_value_bytes(map_values(value), ArrayType(kind.valueType))
        case _:
            return slot
    return greatest(size, slot)

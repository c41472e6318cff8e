"""Readers for input tables.

A table is either ``<data_dir>/<name>.parquet`` (a file or directory) or a job output saved as
``<data_dir>/<name>``. ``data_dir`` may be a comma-separated list of directories; the first that
contains the table takes precedence. This lets one job consume the output of another.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import ArrayType, DataType, StructType

from casemill.runtime import empty_table, repartition_if_small
from casemill.sources import files
from casemill.sources.saved import PartFolder
from casemill.sources.schemas import INPUT_SCHEMAS

BATCH_BYTES_CONFIG_KEY = "spark.casemill.stream.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 2**40


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def find_table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the paths of an input table, or an empty list if it does not exist."""
    for directory in _split_data_dirs(data_dir):
        if files.exists(spark, f"{directory}/{name}.parquet"):
            return [f"{directory}/{name}.parquet"]
        if paths := PartFolder(spark, f"{directory}/{name}").current_paths():
            return paths
    return []


def fingerprint_tables(spark: SparkSession, data_dir: str, names: Sequence[str]) -> int:
    """Hash the path, size and modification time of every file in these tables.

    Only the file listing is read, so this takes no longer than planning a scan.
    """
    paths = [path for name in names for path in find_table_paths(spark, data_dir, name)]
    listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return (
        listing.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. A missing ``optional`` table reads as empty."""
    if optional and not find_table_paths(spark, data_dir, name):
        return empty_table(spark, INPUT_SCHEMAS[name])
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        *_require_table_paths(spark, data_dir, name)
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with at least one partition per core, for expensive per-row work."""
    df = read_table(spark, data_dir, name)
    return repartition_if_small(df, df.columns[0])


def read_validated(
    spark: SparkSession, data_dir: str, name: str, required_schema: str | None = None
) -> DataFrame:
    """Read all columns of an input table, validating it against the required or declared schema."""
    df = spark.read.parquet(*_require_table_paths(spark, data_dir, name))
    expected = StructType.fromDDL(required_schema or INPUT_SCHEMAS[name])
    if mismatches := _find_schema_mismatches(name, df.schema, expected):
        raise SchemaError("; ".join(mismatches))
    return df


def require_columns(df: DataFrame, *names: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` if any of the columns are missing."""
    if missing := [name for name in names if name not in df.columns]:
        raise SchemaError(f"The files lack {', '.join(missing)}")
    return df


def read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the search hits, including any metadata columns."""
    return read_validated(
        spark, data_dir, "search_hits", "hit_seq bigint, cluster_id bigint"
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the case archive with all its columns, for jobs that pass them through."""
    return read_validated(
        spark, data_dir, "case_archive", "case_id bigint, opinion_text string"
    )


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` as a file stream with its declared schema."""
    path = _require_table_paths(spark, data_dir, name)[0]
    if not path.endswith(".parquet"):
        raise ValueError(f"A stream needs a folder {name}.parquet, not a saved table")
    if files.is_file(spark, path):
        # The file stream source accepts a directory or glob pattern, but not a single file path.
        path = path.removesuffix("parquet") + "{parquet}"
    batch_bytes = spark.conf.get(BATCH_BYTES_CONFIG_KEY, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default a stream skips files more than a week older than the latest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def _split_data_dirs(data_dir: str) -> list[str]:
    return [directory.rstrip("/") for directory in str(data_dir).split(",")]


def _require_table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    if paths := find_table_paths(spark, data_dir, name):
        return paths
    raise FileNotFoundError(f"There is no table {name} in {data_dir}")


def _find_schema_mismatches(
    field_path: str, actual: DataType, expected: DataType
) -> list[str]:
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return _find_schema_mismatches(
            field_path, actual.elementType, expected.elementType
        )
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        mismatches = []
        for field in expected:
            child_path = f"{field_path}.{field.name}"
            if field.name in actual.names:
                mismatches += _find_schema_mismatches(
                    child_path, actual[field.name].dataType, field.dataType
                )
            else:
                mismatches.append(f"{child_path} is missing")
        return mismatches
    if actual == expected:
        return []
    return [f"{field_path} is {actual.simpleString()}, not {expected.simpleString()}"]

"""CSV and JSON readers and writers for external tools. Jobs exchange data as Parquet."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    collect_list,
    concat,
    create_map,
    explode,
    from_csv,
    from_json,
    lit,
    lower,
    raise_error,
    replace,
    rtrim,
    sort_array,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from casemill.functions.nested import column_named
from casemill.functions.text import empty_to_null
from casemill.kernels.record_bounds import CSV, JSON
from casemill.runtime import evaluate_once, row_index_in_partition
from casemill.sources.records import has_large_file, split_records
from casemill.sources.single_file import write_single_file

# Quotes are escaped by doubling. Whitespace and carriage returns are preserved as data.
_CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark's from_csv ends a record at U+FFFF, so escape it before parsing and restore it afterwards.
_CSV_ESCAPE_SEQUENCES = {"\ufffe": "\ufffe0", "\uffff": "\ufffe1"}
_STRICT = {"mode": "FAILFAST"}
_WITH_NULLS = {"ignoreNullFields": "false"}
_AFTER_ALL_RECORDS = 2**62


def write_csv(
    rows: DataFrame, path: str, null_marker: str = "NA", folders: Sequence[str] = ()
) -> None:
    """Write CSV files with headers and multiline field support. File names follow the row order.

    ``folders`` lists the partition columns, which become directories and are omitted from the files.
    """
    writer = rows.write.partitionBy(*folders) if folders else rows.write
    writer.options(**_CSV_DIALECT).csv(
        path, header=True, nullValue=null_marker, lineSep="\n"
    )


def write_csv_file(rows: DataFrame, path: str, null_marker: str = "NA") -> None:
    """Write a single CSV file in the ``write_csv`` format by merging parts written in parallel."""

    def write_parts(parts_dir: str) -> None:
        rows.write.options(**_CSV_DIALECT).csv(
            parts_dir, nullValue=null_marker, lineSep="\n"
        )

    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(rows.columns)
    write_single_file(rows.sparkSession, path, header.getvalue(), write_parts)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_marker: str = "NA",
    numbered: str | None = None,
) -> DataFrame:
    """Read multiline CSV files with headers. Empty fields and ``null_marker`` become null.

    Large files are split across tasks. Without a schema every column is a string, so long IDs are
    never inferred as doubles. ``numbered`` names an optional column with a 0-based record index
    across all files, in file name order.
    """
    options = _CSV_DIALECT | _STRICT | {"nullValue": null_marker}
    reader = spark.read.options(**options, header=True, enforceSchema=False)
    df = reader.csv(path, schema=schema, multiLine=True)
    string_cols = {
        f.name: column_named(f.name) for f in df.schema if f.dataType == StringType()
    }
    if numbered or has_large_file(spark, path):
        records = split_records(spark, path, CSV, n_headers=1).withColumn(
            "text", _normalize_csv_record("text")
        )
        records = records.filter(_check_header_and_flag_data(df.columns))
        df = _unpack_parsed_records(
            records, from_csv("text", lit(df.schema.json()), options), numbered
        )
        string_cols = {
            name: _decode_csv_aliases(col) for name, col in string_cols.items()
        }
    return df.withColumns(
        {name: empty_to_null(col) for name, col in string_cols.items()}
    )


def write_json_arrays(rows: DataFrame, path: str) -> None:
    """Write one file per partition, each a JSON array with one record per line.

    The first row of each partition emits both brackets, so no partition is buffered in memory.
    """
    records = rows.select(
        row_index_in_partition().alias("place"),
        to_json(struct("*"), _WITH_NULLS).alias("record"),
    )
    first_lines = create_map(
        lit(-1), lit("["), "place", "record", lit(_AFTER_ALL_RECORDS), lit("]")
    )
    next_line = create_map("place", concat(lit(","), "record"))
    lines = records.select(
        explode(when(F.col("place") == 0, first_lines).otherwise(next_line)).alias(
            "place", "line"
        )
    )
    sorted_lines = lines.sortWithinPartitions("place").select("line")
    # Spark writes a file for the first partition even if it is empty, so always make that one "[]".
    empty_array = rows.sparkSession.range(1, numPartitions=1).select(
        lit("[]").alias("line")
    )
    empty_array.union(sorted_lines).write.option("maxRecordsPerFile", 0).text(path)


def write_sorted_json_array(rows: DataFrame, path: str, order: str) -> None:
    """Write a pretty-printed JSON array to a single file, sorted by ``order``.

    The ``order`` column must be unique and is omitted from the output.
    """
    record = struct(*map(column_named, rows.drop(order).columns))
    is_first = F.col(order) == lit(rows.agg(F.min(order)).first()[0])
    text = to_json(record, _WITH_NULLS | {"pretty": "true"})
    lines = rows.orderBy(order).select(
        when(is_first, text).otherwise(concat(lit(","), text))
    )
    write_single_file(rows.sparkSession, path, "[\n", lines.write.text, "]\n")


def write_json_summary(rows: DataFrame, path: str) -> None:
    """Write a small report, such as one row per topic, as a single sorted JSON array."""
    records = sort_array(collect_list(struct("*")))
    rows.agg(to_json(records, _WITH_NULLS | {"pretty": "true"})).write.text(path)


def read_json_arrays(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    numbered: str | None = None,
    more_fields: bool = False,
) -> DataFrame:
    """Read files that each contain one JSON array of records, splitting large files across tasks.

    See ``read_csv`` for ``numbered``. With ``more_fields``, undeclared fields are inferred and
    added to ``schema``. Inferred fields are sorted by name, so declare those whose order matters.
    """
    if not (numbered or has_large_file(spark, path)):
        return read_small_json_files(spark, path, schema, more_fields)
    records = split_records(spark, path, JSON)
    if more_fields or schema is None:
        schema = _merge_inferred_fields(
            schema, _infer_json_schema(records.select("text"))
        )
    text = when(_has_valid_trailing_delimiter(), F.col("text")).otherwise(
        _raise_file_error(" is cut off or malformed")
    )
    return _unpack_parsed_records(records, from_json(text, schema, _STRICT), numbered)


def read_small_json_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    more_fields: bool = False,
) -> DataFrame:
    """Read JSON arrays or single records, such as saved pages, without splitting the files."""
    reader = spark.read.options(**_STRICT, multiLine=True)
    if more_fields or schema is None:
        schema = _merge_inferred_fields(schema, reader.json(path).schema)
    return reader.json(path, schema)


def _unpack_parsed_records(
    records: DataFrame, parsed: Column, numbered: str | None
) -> DataFrame:
    df = evaluate_once(records, "parsed", parsed)
    if numbered:
        df = df.withColumn(
            "parsed", F.col("parsed").withField(numbered, F.col("number"))
        )
    return df.select("parsed.*")


def _raise_file_error(message: str) -> Column:
    return raise_error(concat("file", lit(message)))


def _normalize_csv_record(record_col: str) -> Column:
    """Strip a record's surrounding line endings and apply ``_CSV_ESCAPE_SEQUENCES``."""
    text = substr(record_col, lit(2))
    has_line_ending = F.col(record_col).endswith("\r") | F.col(record_col).endswith(
        "\n"
    )
    line = when(has_line_ending, rtrim(text, lit("\r\n"))).otherwise(text)
    for character, escaped in _CSV_ESCAPE_SEQUENCES.items():
        line = replace(line, lit(character), lit(escaped))
    return line


def _decode_csv_aliases(col: Column) -> Column:
    for character, escaped in reversed(_CSV_ESCAPE_SEQUENCES.items()):
        col = replace(col, lit(escaped), lit(character))
    return col


def _check_header_and_flag_data(names: list[str]) -> Column:
    """Build a filter that keeps data, drops headers matching ``names`` and fails on other headers."""
    fields = from_csv(
        "text", ", ".join(f"c{i} string" for i in range(len(names))), _CSV_DIALECT
    )
    actual = array(
        *(coalesce(fields[f"c{i}"], lit(name)) for i, name in enumerate(names))
    )
    is_valid = transform(actual, lower) == transform(lit(names), lower)
    header_check = when(is_valid, False).otherwise(
        _raise_file_error(f" lacks the header {','.join(names)}")
    )
    return when(F.col("number").isNotNull(), True).otherwise(header_check)


def _has_valid_trailing_delimiter() -> Column:
    """Check that a JSON record is followed only by the delimiter expected at its position."""
    delimiter = btrim(substring_index("text", "}", -1), lit(" \t\r\n"))
    array_delimiter = when(F.col("is_last"), "]").otherwise(",")
    return delimiter == when(F.col("opening") == "[", array_delimiter).otherwise("")


def _infer_json_schema(json_df: DataFrame) -> StructType:
    """Infer the schema of a column of JSON records. Spark exposes this only in its Java API."""
    spark = json_df.sparkSession
    dataset = getattr(json_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(
        spark._jsparkSession.read().options(_STRICT).json(dataset), spark
    ).schema


def _merge_inferred_fields(
    declared: DataType | str | None, inferred: DataType | None
) -> DataType:
    """Recursively add inferred fields that are missing from the declared type."""
    if isinstance(declared, str):
        declared = StructType.fromDDL(declared)
    if isinstance(declared, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(
            _merge_inferred_fields(declared.elementType, inferred.elementType)
        )
    if isinstance(declared, StructType) and isinstance(inferred, StructType):
        extra = {field.name: field.dataType for field in inferred}
        merged = {
            f.name: _merge_inferred_fields(f.dataType, extra.pop(f.name, None))
            for f in declared
        }
        return StructType(
            [StructField(name, dtype) for name, dtype in (merged | extra).items()]
        )
    return inferred if declared is None else declared

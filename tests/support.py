"""Test helpers for writing small input tables, reading exports, and comparing results."""

import csv
import json
import math
import uuid
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemill.runtime import checkpoint, setting
from casemill.sources.schemas import INPUT_SCHEMAS

csv.field_size_limit(2**30)


def timestamp_at(seconds: int) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def write_input_tables(data_dir: Path, **tables: list | pa.Table) -> str:
    """Append a Parquet file to each named table. Rows are tuples or dicts; omitted fields are null."""
    for name, data in tables.items():
        if not isinstance(data, pa.Table):
            schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
            records = [
                r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in data
            ]
            data = pa.Table.from_pylist(records, schema)
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(data, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def make_archive_rows(*texts: str | None) -> list[dict]:
    """Build one case archive opinion row per text, with case IDs starting at 1."""
    return [
        {"case_id": case_id, "record_type": "o", "opinion_text": text}
        for case_id, text in enumerate(texts, start=1)
    ]


def evaluate(
    spark: SparkSession, expression: Column, values: list, dtype: str = "string"
) -> list:
    """Evaluate the expression on a ``value`` column holding the values and collect the results."""
    schema = to_arrow_schema(StructType.fromDDL(f"value {dtype}"))
    df = spark.createDataFrame(pa.table([values], schema=schema))
    return df.select(expression).toArrow().column(0).to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, using float values only to break ties."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = collect_sorted_tuples(expected)
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _is_close(a, b)
    ]
    assert not mismatches[:2]
    assert len(actual_rows) == len(expected_rows)


def measure_io_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run the action and return the bytes read and written across all Hadoop file systems."""

    def get_io_totals() -> np.ndarray:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return np.sum(
            [(stats.getBytesRead(), stats.getBytesWritten()) for stats in fs_stats],
            axis=0,
        )

    baseline = get_io_totals()
    # Disable vectored reads because the file system statistics do not count them.
    with setting(spark, "parquet.hadoop.vectored.io.enabled", "false"):
        action()
    return tuple((get_io_totals() - baseline).tolist())


def max_rows_per_partition(df: DataFrame) -> int:
    counts_df = checkpoint(df).groupBy(spark_partition_id()).count()
    return counts_df.agg(F.max("count")).first()[0]


def latest_part(out_dir: Path, name: str) -> Path:
    return max(path for path in (out_dir / name).iterdir() if path.is_dir())


def part_count(out_dir: Path, name: str) -> int:
    return len(list((out_dir / name).glob("*/_SUCCESS")))


def read_exported_csv(out_dir: Path, name: str) -> list[dict]:
    """Read a CSV export in file order without Spark, as an external consumer would."""
    records = []
    for path in sorted(latest_part(out_dir, name).glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def report(out_dir: Path, name: str) -> dict:
    return json.loads(
        (latest_part(out_dir / "reports", name) / "report.json").read_text()
    )


def _row_sort_key(row: tuple) -> tuple:
    return [_value_sort_key(value) for value in row], [
        v for v in row if isinstance(v, float)
    ]


def _value_sort_key(value: object) -> tuple:
    if value is None or isinstance(value, float):
        return (0, 0)
    return (1, value if isinstance(value, int | str | datetime) else repr(value))


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return type(a) is type(b) and a == b

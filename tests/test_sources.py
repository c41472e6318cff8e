"""Tests for file formats, input tables and saved tables."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    raise_error,
    sha2,
    when,
)

from casemill.runtime import get_checkpoint_dir
from casemill.sources import saved
from casemill.sources.formats import read_csv, write_json_arrays
from casemill.sources.inputs import SchemaError, read_validated, read_table
from casemill.sources.outputs import OutputFolder
from tests.support import (
    write_input_tables,
    read_exported_csv,
    part_count,
    collect_sorted_tuples,
)

CELLS = st.none() | st.text("a ,\"'\\\n\r\t\f#\x00﻿ é🙂NA", max_size=8)
KEY_VALUE_SCHEMA = "key int, value string"


@given(st.lists(st.tuples(CELLS, CELLS), min_size=80, max_size=80))
def test_csv_round_trips_through_spark_and_external_readers(
    spark, tmp_path_factory, value_pairs
):
    out_dir = tmp_path_factory.mktemp("csv")
    records = [(a, i, b) for i, (a, b) in enumerate(value_pairs)]
    df = spark.createDataFrame(records, "a string, n int, b string")
    path = OutputFolder(spark, out_dir).export("cells", df)

    def normalize_null(value):
        return None if value in ("", "NA") else value

    assert set(collect_sorted_tuples(read_csv(spark, path, df.schema))) == {
        tuple(map(normalize_null, r)) for r in records
    }
    expected_strings = [
        ["NA" if value is None else str(value) for value in record]
        for record in records
    ]
    assert [
        list(row.values()) for row in read_exported_csv(out_dir, "cells")
    ] == expected_strings


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("value,key\n1,2\n")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA).collect()


def test_read_csv_accepts_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'key,value\r\n1,plain\r\n2,"two\nlines"\r\n')
    assert collect_sorted_tuples(read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA)) == [
        (1, "plain"),
        (2, "two\nlines"),
    ]


def test_writes_one_json_array_per_file(spark, tmp_path):
    df = spark.range(0, 9, numPartitions=4).select("id", lit('a\n"b"').alias("text"))
    write_json_arrays(df.filter("id > 1"), str(tmp_path / "out"))
    arrays = [
        json.loads(path.read_text())
        for path in sorted((tmp_path / "out").glob("part-*"))
    ]
    assert sum(arrays, []) == [{"id": i, "text": 'a\n"b"'} for i in range(2, 9)]


def test_schema_validation_reports_type_mismatches_and_missing_columns(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, response_log=pa.table({"seq": ["1"], "case_id": ["1"]})
    )
    with pytest.raises(
        SchemaError, match="seq is string, not bigint.*response_data is missing"
    ):
        read_validated(spark, data_dir, "response_log")


def test_missing_input_raises_unless_optional(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "response_log", optional=True).count() == 0
    with pytest.raises(FileNotFoundError, match="response_log"):
        read_table(spark, str(tmp_path), "response_log")


def test_read_table_uses_first_directory_containing_table(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "given", noun_lexicon=[("old",)], stop_terms=[("the", "a")]
    )
    out = OutputFolder(spark, tmp_path / "made")
    out.save("noun_lexicon", spark.range(1).select(lit("new").alias("lemma")))
    search_path = f"{out.path},{input_dir}"
    assert collect_sorted_tuples(read_table(spark, search_path, "noun_lexicon")) == [
        ("new",)
    ]
    assert collect_sorted_tuples(read_table(spark, search_path, "stop_terms")) == [
        ("the", "a")
    ]


def test_table_contains_latest_overwrite_and_subsequent_appends(spark, tmp_path):
    table = OutputFolder(spark, tmp_path).table("numbers", "id bigint")
    assert collect_sorted_tuples(table.read()) == []
    table.append(spark.range(1))
    table.replace(spark.range(1, 2))
    table.append(spark.range(2, 3), "once")
    table.append(spark.range(3, 4), "once")
    assert collect_sorted_tuples(table.read()) == [(1,), (2,)]


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = OutputFolder(spark, tmp_path).table("numbers", "id bigint")
    table.replace(spark.range(1))
    failing_col = (
        when(col("id") < 7, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(spark.range(8).select(failing_col), "second")
    assert collect_sorted_tuples(table.read()) == [(0,)]
    table.replace(spark.range(5, 6), "second")
    assert collect_sorted_tuples(table.read()) == [(5,)]


def test_upserts_keep_latest_row_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(saved, "MERGED_PARTS", 3)
    monkeypatch.setattr(saved, "MERGE_GROWTH", 2)
    table = OutputFolder(spark, tmp_path).keyed_table(
        "pairs", KEY_VALUE_SCHEMA, ["key"]
    )
    expected = {}
    for step in range(7):
        changes = {
            step: f"new in {step}",
            step // 2: None if step % 2 else f"changed in {step}",
        }
        table.upsert(
            spark.createDataFrame(changes.items(), KEY_VALUE_SCHEMA).coalesce(1),
            f"step{step}",
        )
        expected |= changes
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
    assert len(table.current_paths()) <= 3
    assert table.has("step0") and not table.has("step7")


def test_compaction_preserves_rows_and_deletes_only_current_run_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(saved, "MERGED_PARTS", 2)
    monkeypatch.setattr(saved, "MERGE_GROWTH", 1)
    previous_run_table, table = (
        OutputFolder(spark, tmp_path).table("noun_lexicon") for _ in range(2)
    )
    previous_run_table.append(spark.createDataFrame([("a",), ("b",)], "lemma string"))
    # Simulate the directory left behind by an interrupted compaction.
    (tmp_path / "noun_lexicon" / "000002-from1_stopped").mkdir()
    for words in ([], ["a", None], ["a"], ["a", "b"], []):
        snapshot_df = table.read()
        table.append(spark.createDataFrame(zip(words), "lemma string"))
        assert snapshot_df.count() + len(words) == table.read().count()
    expected = [(None,)] + [("a",)] * 4 + [("b",)] * 2
    assert (
        collect_sorted_tuples(read_table(spark, str(tmp_path), "noun_lexicon"))
        == expected
    )
    unused_parts = [Path(path).name for path in table.unused_paths()]
    assert (
        unused_parts[:2] == ["000001-add", "000002-from1_stopped"]
        and len(unused_parts) == 4
    )


def test_disk_overhead_and_part_count_stay_bounded_over_200_batches(spark, tmp_path):
    out = OutputFolder(spark, tmp_path)
    log_table = out.table("log", "id bigint, body string")
    model_table = out.table("model", "id bigint")

    def make_batch(start: int, end: int) -> DataFrame:
        return spark.range(start, end, numPartitions=1).withColumn(
            "body", sha2(F.hex("id"), 512)
        )

    def get_size_bytes(*directories: Path | str) -> int:
        return sum(
            file.stat().st_size
            for directory in directories
            for file in Path(directory).rglob("part-*")
        )

    log_table.append(make_batch(-50_000, 0), saved.IMPORTED)
    imported_paths, entry_counts, part_sizes = log_table.current_paths(), [], {}
    for batch_id in range(200):
        log_table.append(
            make_batch(50 * batch_id, 50 * batch_id + 50), saved.batch_tag(batch_id)
        )
        entry_counts.append(len(list((tmp_path / "log").iterdir())))
        part_sizes |= {
            path: get_size_bytes(path)
            for path in log_table.current_paths()[1:]
            if path not in part_sizes
        }
    assert max(entry_counts) <= 3 * saved.MERGED_PARTS
    assert get_size_bytes(log_table.path) < 1.2 * get_size_bytes(
        *log_table.current_paths()
    )
    assert log_table.current_paths()[:1] == imported_paths
    assert sum(part_sizes.values()) < 5 * get_size_bytes(*log_table.current_paths()[1:])

    reopened_table = out.table("log", log_table.schema)
    for tag in (saved.IMPORTED, "batch3", "batch199"):
        reopened_table.append(make_batch(0, 1), tag)
    assert collect_sorted_tuples(
        reopened_table.read().agg(count("*"), count_distinct("id"))
    ) == [(60_000, 60_000)]

    for batch_id in range(5):
        model_table.replace(spark.range(batch_id), saved.batch_tag(batch_id))
    assert part_count(tmp_path, "model") == 2 and model_table.has("batch0")


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

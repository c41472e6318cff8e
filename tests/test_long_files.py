"""Tests for reading and writing single CSV and JSON files in parallel."""

import csv
import io
import json
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql.functions import col, spark_partition_id

from casemill.kernels.record_bounds import CSV, JSON, Syntax, cut_stretches, true_starts
from casemill.sources.formats import (
    read_csv,
    read_json_arrays,
    write_csv_file,
    write_sorted_json_array,
)
from tests.support import assert_same_rows, collect_sorted_tuples

# Fragments that could be mistaken for a field or record boundary.
TEXT_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\\",
    "{",
    "}",
    "[",
    "]",
    '"},{"',
    "a",
    " ",
    "é🙂",
    "NA",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)
VALUES = st.recursive(
    TEXTS, lambda children: st.lists(children) | st.dictionaries(TEXTS, children)
)
NESTED_SCHEMA = (
    "id bigint, text string, parts array<struct<note string, inner struct<n int>>>"
)


def make_edge_case_text(rng: Random, max_fragments: int = 12) -> str:
    rare_fragments = ["\x00", "￿", "￾1", "\f"]
    return "".join(
        rng.choices(TEXT_FRAGMENTS + rare_fragments, k=rng.randint(0, max_fragments))
    )


def split_records_locally(content: str, syntax: Syntax, rng: Random) -> list[str]:
    """Extract records with the boundary kernel and a prefix sum, using random splits and batches."""
    batches, start = [], 0
    for chunk in content.encode().split(syntax.separator.encode()):
        if not batches or rng.random() < 0.3:
            batches.append([])
        batches[-1].append({"file": "f", "start": start, "piece": chunk})
        start += rng.random() < 0.3
    rows = pa.Table.from_batches(
        cut_stretches(map(pa.RecordBatch.from_pylist, batches), syntax)
    )
    resolved_splits = true_starts(rows.filter(rows["is_end"])).to_pylist()
    assert not any(split["fault"] for split in resolved_splits)
    rows = [
        Row(
            **{
                name: Row(**value) if isinstance(value, dict) else value
                for name, value in row.items()
            }
        )
        for row in rows.to_pylist()
    ]
    split_states = {
        s["start"]: (s["starts_inside"], s["true_level"], s["before"])
        for s in resolved_splits
    }
    segments_by_record, complete_ids = {}, set()
    for row in (row for row in rows if not row.is_end):
        starts_in_quotes, depth, record_offset = split_states[row.start]
        parse_state = row.from_inside if starts_in_quotes else row.from_outside
        record_id = record_offset + parse_state["count"] * (parse_state.level == depth)
        segments_by_record.setdefault(record_id, []).append(row.text)
        complete_ids |= (
            {record_id}
            if parse_state.is_whole and parse_state.level == depth
            else set()
        )
    assert all(len(segments_by_record[record_id]) == 1 for record_id in complete_ids)
    return [
        b"".join(segments_by_record[i]).decode()
        for i in range(1, max(segments_by_record, default=0) + 1)
    ]


@settings(max_examples=200)
@given(
    st.lists(st.tuples(TEXTS, TEXTS), min_size=1), st.sampled_from(["\r\n", "\n\r\n"])
)
def test_finds_csv_records_across_arbitrary_splits(rows, line_ending):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(rows)
    records = split_records_locally(buffer.getvalue(), CSV, Random(len(rows)))
    assert [tuple(next(csv.reader([text.strip("\r\n")]))) for text in records] == rows


@settings(max_examples=200)
@given(
    st.lists(st.dictionaries(TEXTS, VALUES, max_size=3), max_size=6),
    st.sampled_from([None, 2]),
)
def test_finds_json_records_across_arbitrary_splits(values, indent):
    records = split_records_locally(
        json.dumps(values, indent=indent), JSON, Random(len(values))
    )
    assert [json.loads(text.rstrip(",] \n")) for text in records] == values


def test_parallel_csv_read_matches_single_partition_read(spark, tmp_path, configure):
    rng, path = Random(0), tmp_path / "long name.csv"
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerows(
            [
                ("n", "a.b", "c"),
                *((n, make_edge_case_text(rng), "x") for n in range(300)),
            ]
        )
        file.write('300,a 5" disk,"x"\n\n')
        writer.writerows(
            [(301, '"long",\n' * 1000, ""), (302, "NA", make_edge_case_text(rng))]
        )
        file.write("303,no,ending")
    single_partition_df = read_csv(spark, str(path))
    assert single_partition_df.rdd.getNumPartitions() == 1

    configure("spark.sql.files.maxPartitionBytes", 2000)
    parallel_df = read_csv(spark, str(path))
    assert parallel_df.select(spark_partition_id()).distinct().count() > 3
    assert_same_rows(parallel_df, single_partition_df)
    numbered_df = read_csv(
        spark, str(path), "n int, `a.b` string, c string", numbered="number"
    )
    assert collect_sorted_tuples(numbered_df.select("n", "number")) == [
        (n, n) for n in range(304)
    ]


@pytest.mark.parametrize("indent", [None, 2])
def test_parallel_json_array_read_preserves_records_and_order(
    spark, tmp_path, configure, indent
):
    rng, path = Random(1), tmp_path / "hits.json"
    parts = [{"note": make_edge_case_text(rng), "inner": {"n": n}} for n in range(150)]
    hits = [
        {"id": n, "text": make_edge_case_text(rng), "parts": parts[: n % 3]}
        for n in range(80)
    ]
    path.write_text(
        json.dumps([*hits, {"id": 80, "parts": parts, "rare": 2**62}], indent=indent)
    )
    single_partition_df = read_json_arrays(spark, str(path))

    configure("spark.sql.files.maxPartitionBytes", 2000)
    parallel_df = read_json_arrays(spark, str(path))
    assert parallel_df.select(spark_partition_id()).distinct().count() > 3
    assert_same_rows(parallel_df, single_partition_df)
    numbered_df = read_json_arrays(spark, str(path), "id bigint", "number")
    assert collect_sorted_tuples(numbered_df) == [(n, n) for n in range(81)]


def test_row_numbers_are_contiguous_across_empty_and_nonempty_files(spark, tmp_path):
    contents = {
        "csv": ["n\r\n0\r\n1\r\n", "", "n\n", "\nN\n2"],
        "json": ['[{"n": 0}, {"n": 1}]', "", " [\n] ", '{"n": 2}\n'],
    }
    for file_format, read in {"csv": read_csv, "json": read_json_arrays}.items():
        for name, content in zip("abcd", contents[file_format]):
            (tmp_path / f"{name}.{file_format}").write_bytes(content.encode())
        df = read(spark, f"{tmp_path}/*.{file_format}", "n int", numbered="number")
        assert collect_sorted_tuples(df) == [(0, 0), (1, 1), (2, 2)]


def test_numbers_rows_across_files_and_splits_without_broadcast(
    spark, tmp_path, configure, as_if_large
):
    rng = Random(3)
    bounds = [0, 120, 120, 121, 300, 310, 500]
    for file_index, (start, end) in enumerate(pairwise(bounds)):
        with (tmp_path / f"{file_index}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            rows = ((n, make_edge_case_text(rng)) for n in range(start, end))
            csv.writer(file).writerows([("n", "text"), *rows])
    configure("spark.sql.files.maxPartitionBytes", 1000)
    df = read_csv(spark, str(tmp_path), "n int, text string", numbered="number")
    assert collect_sorted_tuples(df.select("n", "number")) == [
        (n, n) for n in range(bounds[-1])
    ]


@pytest.mark.parametrize("read", [read_csv, read_json_arrays])
def test_empty_file_has_no_records(spark, tmp_path, read):
    (tmp_path / "file").touch()
    assert (
        collect_sorted_tuples(read(spark, str(tmp_path), "n int", numbered="number"))
        == []
    )


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("read", "content", "complaint"),
    [
        (read_csv, 'n\n1\n"2\n', "ends within a record"),
        (read_csv, "other\n1\n", "lacks the header n"),
        (read_csv, "n\n1,2\n", "MALFORMED"),
        (read_json_arrays, '[{"n": 1}, {"n": 2', "ends within a record"),
        (read_json_arrays, '[{"n": 1}, {"n": 2}', "cut off"),
        (read_json_arrays, '[{"n": 1}, 7, {"n": 2}]', "malformed"),
        (read_json_arrays, '[{"n": 1}}, {"n": 2}]', "a brace too many"),
        (read_json_arrays, "[1, 2]", "not an array of records"),
    ],
)
def test_malformed_file_raises(spark, tmp_path, read, content, complaint):
    (tmp_path / "file").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read(spark, str(tmp_path), "n int", numbered="number").collect()


def test_parallel_write_produces_single_file_for_external_readers(
    spark, tmp_path, as_if_large
):
    rng = Random(2)
    records = [
        {"id": n, "text": make_edge_case_text(rng), "parts": None} for n in range(200)
    ]
    df = spark.createDataFrame(records[::-1], NESTED_SCHEMA).withColumn(
        "order", -col("id")
    )
    # The second output directory is accessed through ViewFS, which tasks cannot open directly.
    mount_key = "fs.viewfs.mounttable.store.link./out"
    spark._jsc.hadoopConfiguration().set(mount_key, (tmp_path / "store").as_uri())
    for name, out_dir in {
        "mounted": tmp_path / "mounted",
        "store": "viewfs://store/out",
    }.items():
        write_sorted_json_array(df, f"{out_dir}/a.json", "order")
        write_csv_file(df.orderBy("id").select("id", "text"), f"{out_dir}/a.csv")
        assert json.loads((tmp_path / name / "a.json").read_text()) == records[::-1]
        with (tmp_path / name / "a.csv").open(newline="") as file:
            expected = [
                ["id", "text"],
                *([str(row["id"]), row["text"]] for row in records),
            ]
            assert list(csv.reader(file)) == expected
        assert sorted(path.name for path in (tmp_path / name).glob("[!.]*")) == [
            "a.csv",
            "a.json",
        ]

    write_sorted_json_array(df.limit(0), f"{tmp_path}/empty.json", "order")
    assert json.loads((tmp_path / "empty.json").read_text()) == []
    with pytest.raises(FileExistsError):
        write_csv_file(df, f"{tmp_path}/empty.json")

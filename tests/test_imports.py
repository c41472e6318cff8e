"""Tests for JSON and CSV ingestion and the CLI."""

import json

import pytest

from casemill import cli
from casemill.plans import corpus, imports
from casemill.sources.inputs import SchemaError
from casemill.sources.outputs import OutputFolder
from tests.support import (
    timestamp_at,
    write_input_tables,
    latest_part,
    collect_sorted_tuples,
)

TEN_WORDS = 'one two three "four", five\nsix seven eight nine ten'


def test_builds_corpus_and_archive_from_imported_files(spark, tmp_path):
    hits = [
        {
            "cluster_id": 2**60 + 1,
            "judge": name,
            "opinions": [{"snippet": "x", "id": 3}],
        }
        for name in ["b", "a", "b"]
    ]
    (tmp_path / "hits.json").write_text(json.dumps(hits, indent=2))
    body = json.dumps({"html": f"<p>{TEN_WORDS}</p>"}).replace('"', '""')
    (tmp_path / "log.csv").write_text(
        f'case_id,response_data\n{2**60 + 1},"{body}"\n5,NA\n'
    )

    out_dir = str(tmp_path / "tables")
    hits_df = imports.import_search_hits(spark, str(tmp_path / "hits.json"), out_dir)
    assert hits_df.first().opinions[0].id == 3
    imports.import_response_log(spark, str(tmp_path / "log.csv"), out_dir)
    corpus.merge_texts_and_metadata(spark, out_dir, out_dir)
    export_path = str(latest_part(tmp_path / "tables", "corpus_csv"))
    cases_df = imports.import_case_archive(spark, export_path, out_dir)
    expected = [(0, str(2**60 + 1), TEN_WORDS, "b; a")]
    assert (
        collect_sorted_tuples(
            cases_df.select("case_id", "source_id", "opinion_text", "judge")
        )
        == expected
    )


def test_rows_are_numbered_in_file_order(spark, tmp_path, as_if_large):
    for name, ids in {
        "a.csv": range(3),
        "b.csv": range(3, 400),
        "c.csv": range(400, 420),
    }.items():
        lines = ["case_id,response_data", *(f"{case_id},x" for case_id in ids)]
        (tmp_path / name).write_text("\n".join(lines))
    log_df = imports.import_response_log(
        spark, str(tmp_path / "*.csv"), str(tmp_path / "tables")
    )
    assert collect_sorted_tuples(log_df) == [(i, str(i), "x") for i in range(420)]


def test_import_case_archive_rejects_missing_text_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("text\nsome\n")
    with pytest.raises(SchemaError, match="opinion_text"):
        imports.import_case_archive(spark, str(tmp_path), str(tmp_path / "tables"))


def test_cli_passes_options_and_saves_result(spark, tmp_path, capsys):
    data_dir = write_input_tables(
        tmp_path,
        saved_models=[("K3_alpha0.2_beta0.1", 3, "0.2", "0.1", timestamp_at(0))],
    )
    options = "--topic-counts 2 3 --alphas 0.2 --betas 0.1".split()
    cli.main(
        ["grid_work_list", "--data-dir", data_dir, "--out-dir", data_dir, *options]
    )
    assert "K2_alpha0.2_beta0.1" in capsys.readouterr().out
    result_df = OutputFolder(spark, data_dir).table("results/grid_work_list").read()
    assert collect_sorted_tuples(result_df.select("num_topics", "is_saved")) == [
        (2, False),
        (3, True),
    ]

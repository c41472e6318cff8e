"""Tests for jobs that consume files or models from an upstream stage."""

import csv
import json

import pytest

from casemill.plans import imports, models
from casemill.settings import ParameterGrid
from casemill.sources import files
from casemill.sources.inputs import read_table
from tests.brute_force import THEMES
from tests.support import (
    timestamp_at,
    write_input_tables,
    latest_part,
    report,
    collect_sorted_tuples,
)

GRID = ParameterGrid((1, 4), ("0.1", "asymmetric"), ("0.1",))
THEME_MODEL = {
    "saved_models": [("m", 3, "asymmetric", "0.1", timestamp_at(0))],
    "topic_weights": [
        ("m", n, term, 1.0) for n, theme in enumerate(THEMES) for term in theme
    ],
}


def test_resume_csv_log_appends_in_hit_order_after_failure(
    spark, tmp_path, monkeypatch, as_if_large
):
    hits = [
        {"cluster_id": case_id, "opinions": [{}]}
        for case_id in [9, 1, 12, None, 9, 4, 5, 2, 7]
    ]
    (tmp_path / "hits.json").write_text(json.dumps(hits))
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "z.csv").write_text(
        'response_data,note,case_id\n"a\nb",,1\nNA,x, 12\n,,\n'
    )
    bodies = {
        "9": 'say "nine"',
        "12": "twelve",
        "5": "NA",
        "2": "two",
        "7": "seven",
        "1": "again",
    }
    attempts = [
        (int(case_id), case_id, timestamp_at(0), 200, body)
        for case_id, body in bodies.items()
    ]
    data_dir = write_input_tables(
        tmp_path / "data", fetch_attempts=[*attempts, (4, "4", timestamp_at(0), 404)]
    )

    def resume() -> list[tuple]:
        paths = (str(tmp_path / name) for name in ("hits.json", "log"))
        return collect_sorted_tuples(
            imports.resume_csv_log(spark, *paths, data_dir, tmp_path)
        )

    def rename_then_fail(*args, rename=files.rename) -> None:
        rename(*args)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(files, "rename", rename_then_fail)
        resume()
    resumed = resume()
    expected = [
        ("1", "a\nb"),
        (" 12", None),
        (None, None),
        ("9", 'say "nine"'),
        ("12", "twelve"),
    ]
    expected += [("5", None), ("2", "two"), ("7", "seven")]
    assert [row[:3] for row in resumed] == [
        (n, *record) for n, record in enumerate(expected)
    ]
    assert not resumed[3][3] and resumed[-1][3]
    assert resume() == [(*row[:3], False) for row in resumed]
    missing_df = spark.read.parquet(str(latest_part(tmp_path, "cases_without_body")))
    assert collect_sorted_tuples(missing_df.select("case_id")) == [("4",)]

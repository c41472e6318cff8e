"""Tests for held-out perplexity against hand-computed values."""

import pytest

from casemill.plans.prediction import held_out_perplexity
from tests.support import (
    make_archive_rows,
    timestamp_at,
    write_input_tables,
    collect_sorted_tuples,
)


def test_perplexity_holds_out_every_second_term(spark, tmp_path, either_size):
    texts = [
        "song music the other song",
        "other song",
        "song other",
        None,
        "song music",
    ]
    priors = {"one topic": "0.5", "no weights": "symmetric", "bad prior": "auto"}
    data_dir = write_input_tables(
        tmp_path,
        case_archive=make_archive_rows(*texts),
        saved_models=[
            (label, 2, alpha, "?", timestamp_at(0)) for label, alpha in priors.items()
        ],
        topic_weights=[
            ("one topic", 1, "song", 6.0),
            ("one topic", 1, "music", 2.0),
            ("one topic", 0, "other", 0.0),
        ],
        stop_terms=[("the", "english")],
    )
    assert collect_sorted_tuples(held_out_perplexity(spark, data_dir)) == [
        ("bad prior", None, None, None, None),
        ("no weights", 0, 0, 5, None),
        ("one topic", 2, 3, 2, pytest.approx((1 / 4 * 3 / 4 * 1 / 4) ** (-1 / 3))),
    ]

"""End-to-end tests for the jobs and the five-stage corpus pipeline."""

import base64
import hashlib
import zlib
from collections import Counter
from functools import partial
from io import StringIO
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from casemill import cli
from casemill.llm import jobs, jobs_sql
from casemill.llm.token_shards import TOKENIZER_FILE
from casemill.llm.vocabularies import read_vocabulary
from casemill.runtime import run_in_parallel, checkpoint_to_parquet
from casemill.sources.outputs import OutputFolder
from tests.llm import (
    test_decontamination,
    test_licenses,
    test_repeats,
    test_token_counts,
    test_whitening,
)
from tests.llm.corpora import (
    row_multiset,
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    make_prose,
)
from tests.llm.test_language_model import BruteForceModel
from tests.llm.test_quality import compute_base_metrics
from tests.llm.test_simhash import brute_force_close_pairs, reference_simhash, groups
from tests.llm.test_url_filter import reference_match_url
from tests.support import (
    assert_same_rows,
    write_input_tables,
    run_sql,
    collect_sorted_tuples,
)

JOBS = cli.find_jobs([jobs])


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    def run_job(job):
        return job(spark, sample_dir).toArrow()

    return dict(
        zip(
            JOBS,
            run_in_parallel(spark, *(partial(run_job, job) for job in JOBS.values())),
        )
    )


@pytest.fixture(scope="module")
def sample(sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    return collect_sorted_tuples(docs.select(["doc_id", "text", "source"]))


def collect_leading_columns(table, n_columns):
    return [row[:n_columns] for row in collect_sorted_tuples(table)]


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_benchmark_overlap(results, sample, sample_dir):
    items = collect_sorted_tuples(pq.read_table(f"{sample_dir}/benchmark.parquet"))
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(b",".join(sorted(b"%d" % n for n in ids))),
        )
        for doc_id, n_words, n_hit, _, ids in test_decontamination.brute_force_contamination(
            sample, items
        )
    ]
    assert collect_leading_columns(results["benchmark_overlap"], 6) == [
        (*row, row[2] > 0) for row in expected
    ]
    assert any(row[2] for row in expected)


def test_archive_pages(results, sample_dir):
    pages = collect_sorted_tuples(pq.read_table(f"{sample_dir}/pages.parquet"))
    expected, first_id_by_html = [], {}
    for page_id, _, html in pages:
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        first_id = first_id_by_html.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(html.encode()), digest, *type_and_ref, None))
    assert collect_sorted_tuples(results["archive_pages"]) == expected


def test_line_token_counts(results, sample):
    tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    assert collect_sorted_tuples(
        results["line_token_counts"].drop_columns("section")
    ) == [
        (doc_id, *row)
        for doc_id, text, _ in sample
        for row in test_token_counts.brute_force_token_counts(
            tokenizer, list(StringIO(text)), "majority"
        )
    ]


def test_license_report(results, sample):
    actual = [
        (tuple(row[1]), row[2], tuple(row[3]))
        for row in collect_sorted_tuples(results["license_report"])
    ]
    assert actual == [test_licenses.by_brute_force(text) for _, text, _ in sample]
    licensed_ids = [
        doc_id
        for doc_id, licenses in collect_leading_columns(results["license_report"], 2)
        if licenses
    ]
    keywords = ("Licens", "rights reserved")
    assert (
        licensed_ids
        == [row[0] for row in sample if any(kw in row[1] for kw in keywords)]
        != []
    )


def test_quality_ledger_matches_labels(results, sample, sample_dir):
    metrics = [(doc_id, *compute_base_metrics(text)) for doc_id, text, _ in sample]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in metrics]
    assert collect_leading_columns(results["quality_ledger"], 7) == expected

    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    labeled = (
        results["quality_ledger"].join(labels, "doc_id", join_type="inner").to_pandas()
    )
    assert not labeled.query("base_failed").kept.any()
    assert (
        labeled.query("quality == 1 and toxic == 0 and not base_failed").kept.mean()
        > 0.99
    )
    assert labeled.query("quality == 0").kept.mean() < 0.05


def test_source_mix(results, sample):
    plan = results["source_mix"].to_pandas()
    sources = plan.groupby("source").agg({"taken": "sum", "target": "first"})
    assert sorted(plan.doc_id) == [row[0] for row in sample]
    assert sources.target.sum() == pytest.approx(plan["size"].sum())
    assert list(sources.taken) == pytest.approx(list(sources.target), rel=0.02)


def test_repeated_passages(results, sample):
    assert collect_sorted_tuples(results["repeated_passages"]) == [
        (doc_id, n_bytes, n_bytes - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, n_bytes, spans, deduplicated in test_repeats.brute_force_remove_repeats(
            sample, 100
        )
    ]


def test_language_model_scores(results, sample):
    held_out_mask = [zlib.crc32(str(row[0]).encode()) % 7 == 2 for row in sample]
    model = BruteForceModel(
        [row[1] for row, held_out in zip(sample, held_out_mask) if not held_out],
        order=1,
    )
    expected = [
        (row[0], held_out, *model.base(row[1]))
        for row, held_out in zip(sample, held_out_mask)
    ]
    np.testing.assert_allclose(
        collect_leading_columns(results["language_model_scores"], 6),
        expected,
        rtol=1e-12,
    )
    held_out_scores = results["language_model_scores"].to_pandas().query("held_out")
    assert (held_out_scores.score > held_out_scores.base_score).mean() > 0.5
    assert held_out_scores.score.sum() > held_out_scores.base_score.sum()


def test_near_duplicates(results, sample):
    hashes = [reference_simhash(text) for _, text, _ in sample]
    clusters = groups(hashes, brute_force_close_pairs(hashes, 4))
    first_id_by_hash = {
        simhash: row[0] for row, simhash in reversed(list(zip(sample, hashes)))
    }
    assert collect_sorted_tuples(results["near_duplicates"]) == [
        (
            row[0],
            f"{simhash % 2**64:016x}",
            min(map(first_id_by_hash.get, clusters[simhash])),
        )
        for row, simhash in zip(sample, hashes)
    ]


def test_token_output(results, sample):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(TOKENIZER_FILE))
    encodings = tokenizer.encode_batch(
        [row[1] for row in sample], add_special_tokens=False
    )
    ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(
        (row[0] for row in sample), offsets, map(len, ids), map(zlib.crc32, ids)
    )
    assert collect_sorted_tuples(results["token_output"]) == list(expected)


def test_whitened_embeddings(results, sample_dir):
    rows = collect_sorted_tuples(pq.read_table(f"{sample_dir}/embeddings.parquet"))
    expected = test_whitening.brute_force_whitening(rows)
    test_whitening.assert_whitened(results["whitened_embeddings"], expected)


def test_benchmark_search(results, sample_dir):
    expected = run_sql(jobs_sql.BEST_DOCUMENTS_PER_ITEM, sample_dir)
    assert_same_rows(results["benchmark_search"], expected)


def test_url_verdicts(results, sample_dir):
    pages = collect_sorted_tuples(pq.read_table(f"{sample_dir}/pages.parquet"))
    actual = [
        (*row[:4], row[3] and row[4])
        for row in collect_sorted_tuples(results["url_verdicts"])
    ]
    assert actual == [(page_id, *reference_match_url(url)) for page_id, url, _ in pages]


def test_results_are_unchanged_after_shuffle_file_loss(spark, tmp_path):
    make_documents(spark, make_edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    data_dir = write_input_tables(
        tmp_path, benchmark=pa.table({"item_id": [1], "text": [make_prose(3, 12)]})
    )
    names = "benchmark_overlap language_model_scores near_duplicates repeated_passages source_mix"
    dfs = run_in_parallel(
        spark, *(partial(JOBS[job], spark, data_dir) for job in names.split())
    )
    expected = [Counter(df.collect()) for df in dfs]
    assert {rows.total() for rows in expected} == {len(make_edge_case_rows())}
    # Unregister the map outputs, as Spark does when it loses an executor.
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert [Counter(df.collect()) for df in dfs] == expected


def test_cli_exposes_all_jobs():
    options = cli.build_parser(JOBS).parse_args(
        "source_mix --data-dir in --weights 3 1".split()
    )
    assert (len(JOBS), options.weights) == (13, [3.0, 1.0])


def test_each_pipeline_stage_handles_edge_case_documents(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, benchmark=pa.table({"item_id": ["x"], "text": [make_prose(3, 12)]})
    )
    docs = make_documents(spark, make_edge_case_rows())
    columns = docs.columns
    ids_by_stage = [row_multiset(docs, "doc_id")]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = checkpoint_to_parquet(stage(spark, docs, data_dir))
        ids_by_stage.append(row_multiset(docs, "doc_id"))

    def count_ids(*doc_ids):
        return Counter(zip(doc_ids))

    original, filtered, deduplicated, decontaminated, mixed, tokenized = ids_by_stage
    assert original - filtered == count_ids(1, 2, 3, 4, 5, 6, 7, None)
    assert filtered - deduplicated == count_ids(2**40, 50, None)
    assert deduplicated - decontaminated == count_ids(13)
    assert (
        set(mixed) <= set(decontaminated)
        and mixed != decontaminated
        and mixed[50,] == 3
    )
    assert tokenized == mixed


def test_pipeline_runs_on_empty_table(spark, tmp_path):
    make_numbered_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    data_dir = write_input_tables(
        tmp_path, benchmark=pa.table({"item_id": [1], "text": ["item"]})
    )
    result = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    ]
    assert list(tmp_path.glob("out/tokens/*/parts/_SUCCESS"))
    assert list(tmp_path.glob("out/ledger/*/_SUCCESS"))


def test_quality_stage_records_rejection_reasons(spark, tmp_path):
    notice = f"{make_prose(1, 150)} Trash is collected on Mondays, so put out your trash on Sundays."
    filtered = corpus_pipeline.filter_quality(
        spark, make_numbered_documents(spark, notice, "short"), "", tmp_path
    )
    out = OutputFolder(spark, tmp_path)
    assert collect_sorted_tuples(filtered.select("doc_id")) == [(0,)]
    assert collect_sorted_tuples(
        out.table("ledger").read().select("doc_id", "failure_bits")
    ) == [(0, 0), (1, 1)]
    assert (
        out.table("ablations").read().where("n_regained = 1").first().rule
        == "too_short"
    )


def test_pipeline_reruns_only_incomplete_or_stale_stages(
    spark, tmp_path, monkeypatch, stop_at
):
    stage_calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            stage_calls.append(doc_id)
            return docs.where(f"doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    def write_documents(*ids):
        write_input_tables(
            tmp_path, documents=pa.table({"doc_id": ids, "text": ["a text"] * len(ids)})
        )

    def run_pipeline():
        return sorted(
            row_multiset(
                corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")), "doc_id"
            )
        )

    stages = [make_drop_stage(1), make_drop_stage(2), corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    data_dir = write_input_tables(
        tmp_path, benchmark=pa.table({"item_id": [1], "text": ["item"]})
    )
    write_documents(1, 2, 3)
    with stop_at("without_2"):
        run_pipeline()
    assert (run_pipeline(), stage_calls) == ([(3,)], [1, 2, 2])
    write_documents(4)
    assert (run_pipeline(), stage_calls) == ([(3,), (4,)], [1, 2, 2, 1, 2])

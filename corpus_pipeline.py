"""Pipeline that converts raw documents into token shards for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last return rows of ``docs`` with every
input column preserved, regardless of its name. Texts are never truncated, and empty input produces
empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casemill.llm import decontamination, jobs, mixing, quality, simhash
from casemill.runtime import checkpoint_to_parquet
from casemill.sources.outputs import OutputFolder


def filter_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts.

    Duplicates are kept. A ledger of all documents and their rejection reasons is saved along with
    its ablations.
    """
    ledger_df = checkpoint_to_parquet(quality.ledger_with_rows(docs))
    jobs.save_ledger(ledger_df.drop("row"), out_dir)
    return quality.filter_by_policy(ledger_df, quality.STANDARD_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the smallest id in each.

    Exact duplicates form one cluster, as do all texts without words. Null ids sort last.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a passage from the ``benchmark`` table. Keep null and empty texts."""
    return decontamination.drop_contaminated(docs, jobs.read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match each source's target share of the word count.

    Upsampled rows keep their id. Null is treated as a separate source, and texts without words are
    dropped.
    """
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, jobs.SOURCE_WEIGHTS))
    return mixing.apply_mix(docs, plan)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token shards in id order and return a manifest.

    Null ids sort last, and a null or empty text is encoded as just the end-of-text token.
    """
    return jobs.export_tokens(docs, out_dir)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to Parquet between stages.

    If ``out_dir`` is set, the ledger, shards and stage outputs are saved there, and an interrupted
    run resumes after its last completed stage unless the input files have changed. Otherwise, stage
    outputs go to temporary tables, and the ledger and shards go to a new shared directory.
    """
    out = OutputFolder(spark, out_dir, "token_corpus").built_from(
        sf_dir, "documents", "benchmark"
    )

    def run_stage(stage: Callable[..., DataFrame], docs: DataFrame) -> DataFrame:
        writes_output = stage in (filter_quality, write_tokens)
        return (
            stage(spark, docs, sf_dir, out.path)
            if writes_output
            else stage(spark, docs, sf_dir)
        )

    docs = jobs.read_documents(spark, sf_dir)
    *selection_stages, (_, write_stage) = STAGES
    for name, stage in selection_stages:
        compute_stage = partial(run_stage, stage, docs)
        docs = (
            out.stage(name, compute_stage)
            if out_dir
            else checkpoint_to_parquet(compute_stage())
        )
    return run_stage(write_stage, docs)

"""Evaluate saved topic models on held-out text."""

import logging
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit, try_divide, zeroifnull

from casemill.operators.inference import MixtureModel
from casemill.operators.topics import select_model, to_term_rows
from casemill.plans import job
from casemill.plans.terms import load_archive_terms
from casemill.runtime import (
    checkpoint,
    empty_table,
    run_in_parallel,
    checkpoint_to_parquet,
)
from casemill.settings import SYMMETRIC, ModelSpec
from casemill.sources.inputs import read_table

# Number of models scored in parallel. This also limits how many are broadcast at once.
MAX_CONCURRENT_MODELS = 5

_TOTALS_SCHEMA = "label string, n_cases bigint, n_predicted bigint, n_skipped bigint, perplexity double"

logger = logging.getLogger("casemill")


@job
def held_out_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's perplexity, holding out every second term of each opinion.

    Uses document completion (Wallach et al., 2009). Lower ``perplexity`` is better, but it covers
    only the ``n_predicted`` in-vocabulary occurrences in the ``n_cases`` with in-vocabulary terms
    in both halves, so compare ``n_skipped`` too. Models with an invalid alpha prior get nulls.
    """
    saved_models = read_table(spark, data_dir, "saved_models")
    term_lists, term_rows = run_in_parallel(
        spark,
        lambda: checkpoint(load_archive_terms(spark, data_dir)),
        lambda: checkpoint_to_parquet(
            to_term_rows(read_table(spark, data_dir, "topic_weights"))
        ),
    )
    totals = [empty_table(spark, _TOTALS_SCHEMA)]
    for batch in batched(
        saved_models.select("label", "num_topics", "alpha").collect(),
        MAX_CONCURRENT_MODELS,
    ):
        totals += run_in_parallel(
            spark,
            *(
                partial(_compute_perplexity_totals, model, term_rows, term_lists)
                for model in batch
            )
        )
    return saved_models.select("label").join(
        reduce(DataFrame.union, totals), "label", "left"
    )


def _compute_perplexity_totals(
    saved: Row, term_rows: DataFrame, term_lists: DataFrame
) -> DataFrame:
    try:
        alpha = ModelSpec(saved.num_topics, saved.alpha, SYMMETRIC).alpha_values
    except ValueError as exc:
        logger.warning("Model %s is not tested: %s", saved.label, exc)
        return empty_table(term_rows.sparkSession, _TOTALS_SCHEMA)
    predictions = MixtureModel(select_model(term_rows, saved.label), alpha).predict(
        term_lists
    )
    n_predicted = zeroifnull(F.sum("n_predicted"))
    totals = predictions.select("prediction.*").agg(
        count_if(col("n_predicted") > 0).alias("n_cases"),
        n_predicted.alias("n_predicted"),
        (zeroifnull(F.sum("n_held_out")) - n_predicted).alias("n_skipped"),
        exp(-try_divide(F.sum("log_likelihood"), n_predicted)).alias("perplexity"),
    )
    return checkpoint(totals.select(lit(saved.label).alias("label"), "*"))

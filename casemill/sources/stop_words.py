"""Stop words for topic modelling."""

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from casemill.sources.inputs import find_table_paths, read_table

# Court, party and citation terms that appear in nearly every US opinion.
LEGAL_STOP_WORDS = """
    act appellant appellants appellee appellees case cir counsel court defendant defendants district
    f2d f3d fd federal id infra law lawyer party petitioner petitioners plaintiff plaintiffs
    respondent respondents rptr see state supp supra united
""".split()

# Excluded from Spark's English stop words because they carry meaning in legal reasoning.
MODAL_VERBS = {"cannot", "could", "ought", "would"}


def read_stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``stop_terms`` input table, falling back to the default lists if it is missing."""
    if find_table_paths(spark, data_dir, "stop_terms"):
        return read_table(spark, data_dir, "stop_terms")
    return default_stop_terms(spark)


def default_stop_terms(spark: SparkSession) -> DataFrame:
    """Return Spark's English list, with contractions split to match tokens, and the legal list."""
    spark_stop_words = StopWordsRemover.loadDefaultStopWords("english")
    english_words = {
        token for word in spark_stop_words for token in word.split("'")
    } - MODAL_VERBS
    stop_lists = {"english": sorted(english_words), "legal": LEGAL_STOP_WORDS}
    rows = [
        {"word": word, "list_name": name}
        for name, words in stop_lists.items()
        for word in words
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))

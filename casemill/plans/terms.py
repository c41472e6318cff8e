"""Text preprocessing jobs for the archive: tokens, lemmas, terms, dictionary and term reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, size

from casemill.functions.text import empty_to_null, tokenize, word_count
from casemill.operators import sketches, term_reports
from casemill.operators.terms import Preprocessor, build_lemma_lookup
from casemill.operators.training import EncodedCorpus
from casemill.operators.vocabulary import to_bags_of_words, build_dictionary, with_terms
from casemill.plans import job
from casemill.runtime import repartition_if_small
from casemill.sources.inputs import read_repartitioned, read_table
from casemill.sources.outputs import OutputFolder
from casemill.sources.stop_words import read_stop_terms

# Purpose label for the output folder that holds the encoded archive and its fitted models.
ARCHIVE_STUDY = "archive_study"
WORD_LISTS = ("stop_terms", "noun_lexicon", "noun_exceptions")
TERMS_PER_COURT = 10


class Encoding(NamedTuple):
    """The three saved tables used for topic modelling, and the version of their input."""

    term_lists: DataFrame
    dictionary: DataFrame
    bags: DataFrame
    version: str

    def for_training(self) -> EncodedCorpus:
        """Return the bags of words and their sizes, keyed by the first column of ``term_lists``."""
        return EncodedCorpus.measure(
            self.bags, self.term_lists.columns[0], self.dictionary
        )


@job
def tokenize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every opinion into lowercase tokens."""
    cases = read_repartitioned(spark, data_dir, "case_archive")
    tokens = cases.select("case_id", tokenize("opinion_text").alias("tokens"))
    return tokens.withColumn("n_tokens", size("tokens"))


@job
def lemma_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every distinct token in the archive to its noun lemma."""
    cases = read_repartitioned(spark, data_dir, "case_archive")
    return term_reports.count_token_lemmas(cases, _load_lemma_lookup(spark, data_dir))


@job
def preprocess_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each opinion to the ordered list of terms that topic models use."""
    return load_archive_terms(spark, data_dir).withColumn("n_terms", size("terms"))


@job
def stop_word_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the stop lists and count the tokens that each stop word removes."""
    return term_reports.count_stop_words(
        read_repartitioned(spark, data_dir, "case_archive"),
        _load_lemma_lookup(spark, data_dir),
        read_stop_terms(spark, data_dir),
    )


@job
def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unpruned dictionary: an id and frequencies for every term."""
    return build_dictionary(load_archive_terms(spark, data_dir))


@job
def encode_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save term lists, dictionary and bags of words, and return one row per case and term."""
    encoding = encode_archive(OutputFolder(spark, out_dir, ARCHIVE_STUDY), data_dir)
    entries = inline(arrays_zip("term_ids", "counts")).alias("term_id", "n")
    term_counts = with_terms(
        encoding.bags.select("case_id", entries), encoding.dictionary
    )
    return term_counts.select("case_id", "term", "term_id", col("n").cast("bigint"))


@job
def top_terms_per_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each court's most frequent terms, to spot boilerplate that belongs on the stop list."""
    return term_reports.get_most_frequent_terms(
        _load_court_terms(spark, data_dir), "court_id", TERMS_PER_COURT
    )


@job
def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size overall and per court, to size a model before fitting."""
    return sketches.estimate_vocabulary(
        _load_court_terms(spark, data_dir), "court_id", scope="court"
    )


@job
def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the archive's most frequent terms without building the dictionary."""
    return sketches.find_frequent_terms(load_archive_terms(spark, data_dir))


@job
def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of opinion word counts for each court."""
    cases = read_repartitioned(spark, data_dir, "case_archive").filter(
        col("opinion_text").isNotNull()
    )
    lengths = cases.select(
        empty_to_null("court_id").alias("court_id"),
        word_count("opinion_text").alias("n_words"),
    )
    return sketches.estimate_quantiles(lengths, "court_id", "n_words")


def load_preprocessor(spark: SparkSession, data_dir: str) -> Preprocessor:
    """Build a preprocessor from the word lists. Without a lexicon, tokens are not lemmatized."""
    return Preprocessor(
        read_stop_terms(spark, data_dir), _load_lemma_lookup(spark, data_dir)
    )


def load_archive_terms(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Return ``case_id``, the ``keep`` columns and ``terms`` for every archived case."""
    cases = read_repartitioned(spark, data_dir, "case_archive")
    return load_preprocessor(spark, data_dir).term_lists(
        cases, "opinion_text", "case_id", *keep
    )


def encode_archive(out: OutputFolder, data_dir: str) -> Encoding:
    """Encode the archive, reusing any stages already saved in ``out`` for the same input."""
    out = out.built_from(data_dir, "case_archive", *WORD_LISTS)
    return encode(
        out, out.stage("term_lists", lambda: load_archive_terms(out.spark, data_dir))
    )


def load_encoded_corpus(out: OutputFolder) -> Encoding:
    """Load the latest encoding saved in ``out``. The source texts and word lists are not needed."""
    tables = [out.table(name) for name in ("term_lists", "dictionary", "bags")]
    dfs = [table.read() for table in tables]
    versions = {table.current_parts()[0].tag for table in tables}
    if len(versions) > 1:
        raise ValueError(f"The last encoding in {out.path} was not finished")
    return Encoding(*dfs, versions.pop())


def encode(out: OutputFolder, term_lists: DataFrame) -> Encoding:
    """Save the dictionary and bags of words for saved term lists, unless already in ``out``."""
    key = term_lists.columns[0]
    term_lists = repartition_if_small(term_lists, key)
    dictionary = out.stage("dictionary", lambda: build_dictionary(term_lists))
    bags = out.stage(
        "bags", lambda: to_bags_of_words(term_lists.select(key, "terms"), dictionary)
    )
    return Encoding(term_lists, dictionary, bags, out.version)


def _load_lemma_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    lexicon = read_table(spark, data_dir, "noun_lexicon", optional=True)
    return build_lemma_lookup(
        lexicon, read_table(spark, data_dir, "noun_exceptions", optional=True)
    )


def _load_court_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = load_archive_terms(spark, data_dir, "court_id")
    return terms.withColumn("court_id", empty_to_null("court_id"))

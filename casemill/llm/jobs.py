"""Jobs that apply each training-data operator to an input table, with a report row per document.

The tables are ``documents`` (``doc_id, text, source``), ``benchmark`` (``item_id, text``),
``pages`` (``page_id, url, html``) and ``embeddings`` (``vec_id, embedding``). Long outputs, such as
texts and ids, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    explode,
    floor,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from casemill.llm import (
    decontamination,
    language_model,
    licenses,
    mixing,
    quality,
    ranked_search,
    repeats,
    simhash,
    token_counts,
    token_shards,
    url_filter,
    warc,
    whitening,
)
from casemill.llm.url_filter import ALLOW, BLOCK, UrlRule
from casemill.plans import job
from casemill.runtime import repartition_if_small, checkpoint_to_parquet
from casemill.sources.inputs import find_table_paths, read_validated, read_repartitioned
from casemill.sources.outputs import OutputFolder

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
# A document is held out if the CRC-32 of its id as a string, modulo FOLDS, is HELD_OUT_FOLD.
FOLDS = 7
HELD_OUT_FOLD = 2
# Embeddings are whitened in fixed point: quantized to 1/1024 and offset to be positive.
FIXED_POINT_SCALE = 1024
FIXED_POINT_OFFSET = 100_000
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with all its columns."""
    docs = read_validated(spark, data_dir, "documents", "doc_id bigint, text string")
    return repartition_if_small(docs, "doc_id")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table. Its ``item_id`` may be of any type."""
    return read_validated(spark, data_dir, "benchmark", "text string")


def read_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``url_rules`` table, falling back to ``URL_RULES`` if it does not exist."""
    if not find_table_paths(spark, data_dir, "url_rules"):
        return url_filter.build_rule_table(spark, URL_RULES)
    return read_validated(
        spark, data_dir, "url_rules", "verdict string, host string, path string"
    )


@job
def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the items that they match."""

    def summarize_items(item_ids: Column) -> Column:
        ids_csv = array_join(sort_array(item_ids.cast("array<string>")), ",")
        n_items = size(item_ids).cast("bigint").alias("n_items")
        return struct(n_items, sha2(ids_csv, 256).alias("items_sha256"))

    docs = read_documents(spark, data_dir)
    items = read_benchmark(spark, data_dir)
    return decontamination.find_benchmark_spans(
        docs, items, window, describe=summarize_items
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids.*",
        (col("n_hit") > 0).alias("contaminated"),
        size("spans").cast("bigint").alias("n_spans"),
    )


@job
def archive_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages as .warc.zst archives, then read them back and report each page's record."""
    path = OutputFolder(spark, out_dir).export(
        "archives",
        read_repartitioned(spark, data_dir, "pages"),
        lambda pages, folder: warc.write_archives(pages, folder, min_revisit_bytes),
    )
    records = warc.read_archives(spark, path).filter(
        ~col("record_type").eqNullSafe("warcinfo")
    )
    return warc.resolve_revisits(checkpoint_to_parquet(records.drop("payload"))).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


@job
def line_token_counts(
    spark: SparkSession,
    data_dir: str,
    rule: str = "majority",
    rank_file: str = token_counts.RANK_FILE,
) -> DataFrame:
    """Count tokens per line by tokenizing each whole document and attributing tokens to lines."""
    docs = read_documents(spark, data_dir)
    return token_counts.attribute_tokens(
        docs, token_counts.line_sections(), rule, rank_file
    )


@job
def quality_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: str = quality.STANDARD_POLICY.version,
    blocked_words: tuple[str, ...] = (),
) -> DataFrame:
    """Save per-document failure bitmasks and per-rule ablations, then apply a quality policy."""
    policies = {p.version: p for p in quality.POLICIES}
    if policy not in policies:
        raise ValueError(f"The policy is one of {', '.join(policies)}, not {policy}")
    docs = read_documents(spark, data_dir)
    ledger = save_ledger(
        quality.build_ledger(docs, blocked_words=blocked_words), out_dir
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return ledger.select(
        *leading_cols,
        (~quality.BASE_POLICY.passes()).alias("base_failed"),
        policies[policy].passes().alias("kept"),
        lit(policy).alias("policy"),
        *ledger.drop(*leading_cols).columns,
    )


@job
def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    max_copies: int = mixing.MAX_COPIES,
) -> DataFrame:
    """Plan how many words to sample per document, cycling the weights over sources by name."""
    docs = read_documents(spark, data_dir)
    plan = mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, weights), max_copies=max_copies
    )
    return plan.withColumn("repeat", explode(sequence(lit(1), "n_rows"))).select(
        "doc_key.doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "source",
        "rate",
        "copies",
    )


@job
def repeated_passages(
    spark: SparkSession, data_dir: str, width: int = repeats.WINDOW_BYTES
) -> DataFrame:
    """Report what substring deduplication removes from each document, keeping first occurrences."""
    return repeats.remove_duplicate_substrings(
        read_documents(spark, data_dir), width
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


@job
def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = language_model.ORDER
) -> DataFrame:
    """Score every document with an n-gram model trained on six of seven folds."""
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    return language_model.score_documents(
        read_documents(spark, data_dir), is_held_out, order
    )


@job
def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its group of near duplicates."""
    docs = read_documents(spark, data_dir)
    return simhash.find_near_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


@job
def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses declared in each document, and the most restrictive terms among them."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


@job
def token_output(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str = token_shards.TOKENIZER_FILE,
    end_id: int = token_shards.END_ID,
) -> DataFrame:
    """Write compressed token shards, then read them back and report each document."""
    return export_tokens(
        read_documents(spark, data_dir), out_dir, tokenizer_file, end_id
    )


@job
def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = whitening.N_COMPONENTS
) -> DataFrame:
    """Whiten the embeddings, returning one row per valid vector and leading principal component.

    ``deviation`` is n² times the vector's squared distance from the mean: exact, or null on 64-bit
    overflow. ``identity_error`` is measured on the whitened vectors themselves.
    """
    embeddings = repartition_if_small(
        read_validated(spark, data_dir, "embeddings", "vec_id bigint"), "vec_id"
    )
    vectors = checkpoint_to_parquet(
        embeddings.select("vec_id", transform("embedding", _to_fixed_point).alias("x"))
    )
    model = whitening.fit_whitening(vectors, col("x"), n_components)

    x, n = col("x"), lit(model.n).cast("bigint")
    deviation = _squared_deviation(
        x, n, lit(model.sums).try_cast("array<bigint>")
    ).alias("deviation")
    valid_vectors = vectors.filter(model.accepts(x))
    whitened = checkpoint_to_parquet(
        valid_vectors.select("vec_id", deviation, model.whiten(x).alias("white"))
    )
    return whitened.select("*", posexplode("white").alias("place", "whitened")).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        lit(model.explained)[col("place")].alias("explained"),
        lit(whitening.identity_error(whitened, col("white"))).alias("identity_error"),
    )


@job
def benchmark_search(
    spark: SparkSession, data_dir: str, top: int = ranked_search.TOP_DOCUMENTS
) -> DataFrame:
    """Rank the documents for each benchmark item by BM25, to detect even paraphrased leakage."""
    docs = read_documents(spark, data_dir)
    items = read_benchmark(spark, data_dir)
    return ranked_search.search_documents(docs, items, top)


@job
def url_verdicts(
    spark: SparkSession, data_dir: str, min_distrust: float = url_filter.MIN_DISTRUST
) -> DataFrame:
    """Allow or block each page by URL rules, falling back to its host's link graph score.

    Rules come from the ``url_rules`` table (``verdict, host, path``) if it exists.
    """
    pages = read_repartitioned(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages, read_url_rules(spark, data_dir), min_distrust
    )


def save_ledger(ledger: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Save the ``ledger`` and ``ablations`` tables, and return the saved ledger."""
    out = OutputFolder(ledger.sparkSession, out_dir)
    saved = out.save("ledger", ledger)
    out.save("ablations", quality.ablations(saved))
    return saved


def export_tokens(
    docs: DataFrame,
    out_dir: str | None = None,
    tokenizer_file: str = token_shards.TOKENIZER_FILE,
    end_id: int = token_shards.END_ID,
) -> DataFrame:
    """Write token shards, and return ``doc_id, start, n_tokens, ids_crc32`` from the files."""
    path = OutputFolder(docs.sparkSession, out_dir).export(
        "tokens",
        docs,
        lambda df, folder: token_shards.write_shards(
            df, folder, tokenizer_file, end_id
        ),
    )
    decoded = token_shards.read_documents(docs.sparkSession, path)
    return decoded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _to_fixed_point(entry: Column) -> Column:
    """Convert to fixed point, or null if non-finite or beyond a double's exact integer range."""
    scaled = entry.cast("double") * FIXED_POINT_SCALE
    return when(F.abs(scaled) < 2.0**53, floor(scaled) + FIXED_POINT_OFFSET)


def _squared_deviation(vector: Column, n: Column, sums: Column) -> Column:
    def add_square(acc: Column, diff: Column) -> Column:
        return try_add(acc, try_multiply(diff, diff))

    diffs = zip_with(
        vector, sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    return aggregate(diffs, lit(0).cast("bigint"), add_square)

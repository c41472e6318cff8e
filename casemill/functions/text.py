"""Column expressions for tokenizing text, stripping markup and handling empty strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    regexp_substr,
)

# Java's \w matches only ASCII, so use the Unicode letter and number classes explicitly.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
# The second alternative consumes everything after an unclosed '<' to keep matching linear-time.
TAG_OR_UNCLOSED_PATTERN = r"<[^>]*+>|(<[^>]*+)"


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode's default rules. Plain ``lower`` depends on the JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase words, preserving order. Null input returns an empty array."""
    return regexp_extract_all(lower_case(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text. Null input returns null."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def has_min_words(text: Column | str, min_words: int) -> Column:
    """Return whether the text has at least ``min_words`` words, short-circuiting at that count."""
    word_character = WORD_PATTERN.removesuffix("+")
    pattern = rf"\A(?:[^{word_character}]*+{word_character}++){{{min_words}}}"
    return regexp_like(text, lit(pattern))


def strip_tags(text: Column | str) -> Column:
    """Remove each span from '<' to the next '>', preserving entities and any unclosed '<'."""
    return regexp_replace(text, TAG_OR_UNCLOSED_PATTERN, "$1")


def empty_to_null(value: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(value, lit(""))


def is_non_empty(col_name: str) -> Column:
    """Check that a string column is neither null nor empty. Supports Parquet predicate pushdown."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def leading_year(date: Column | str) -> Column:
    """Extract the leading four-digit year from a free-form date, or null if there is none."""
    return regexp_substr(date, lit(r"\A[0-9]{4}")).cast("int")
